WITH fits AS (
    SELECT regionid, regr_slope(later.reading, earlier.reading) AS slope,
           regr_intercept(later.reading, earlier.reading) AS intercept
    FROM readings later JOIN readings earlier USING (metric, regionid)
    WHERE metric = 'demand' AND later.settlementdate = earlier.settlementdate + INTERVAL 5 MINUTE
      AND later.settlementdate <= TIMESTAMP '2025-01-01'
    GROUP BY ALL
    HAVING count(DISTINCT earlier.reading) > 1
)
SELECT DISTINCT regionid, settlementdate AS based_on, reading AS totaldemand,
       settlementdate + INTERVAL 5 MINUTE AS forecast_time, coalesce(intercept + slope * reading, reading) AS predicted
FROM published_rows LEFT JOIN fits USING (regionid)
WHERE metric = 'demand' AND intervention = 0 AND isfinite(reading) AND regionid IS NOT NULL AND on_grid
  AND settlementdate > TIMESTAMP '2025-01-01'
