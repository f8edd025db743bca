-- The value that stands for each metric, region and interval.
SELECT metric, regionid, settlementdate, reading, CAST(settlementdate - INTERVAL 5 MINUTE AS DATE) AS market_day
FROM published_rows
WHERE intervention = 0 AND isfinite(reading) AND regionid IS NOT NULL AND on_grid
QUALIFY row_number() OVER (
    PARTITION BY metric, regionid, settlementdate ORDER BY lastchanged DESC NULLS LAST, reading DESC
) = 1
