WITH wanted AS (
    SELECT DISTINCT regionid, unnest(generate_series(
        time_bucket(INTERVAL 5 MINUTE, period_start) + INTERVAL 5 MINUTE, period_end, INTERVAL 5 MINUTE
    )) AS settlementdate
    FROM requested_regions
)
SELECT regionid, CAST(year(settlementdate) * 100 + month(settlementdate) AS INTEGER) AS ym, count(*) AS n_wanted,
       count(*) FILTER (reading IS NULL) AS n_missing,
       min(settlementdate) FILTER (reading IS NULL) AS first_missing,
       max(settlementdate) FILTER (reading IS NULL) AS last_missing
FROM wanted LEFT JOIN (FROM readings WHERE metric = 'demand') USING (regionid, settlementdate)
GROUP BY ALL
