WITH observed AS (
    FROM paired_readings WHERE rrp IS NOT NULL AND totaldemand IS NOT NULL
), grid AS (
    SELECT regionid, unnest(generate_series(min(settlementdate), max(settlementdate), INTERVAL 5 MINUTE)) AS moment
    FROM observed
    GROUP BY regionid
)
SELECT g.regionid, moment AS settlementdate, rrp, totaldemand, moment <> o.settlementdate AS is_filled
FROM grid g ASOF JOIN observed o ON g.regionid = o.regionid AND moment >= o.settlementdate
