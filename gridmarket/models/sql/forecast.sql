WITH pairs AS (
    SELECT metric, regionid, settlementdate, reading AS actual,
           lag(reading) OVER (PARTITION BY metric, regionid ORDER BY settlementdate) AS lag_1
    FROM readings
    QUALIFY lag_1 IS NOT NULL
), fits AS (
    SELECT metric, regionid, regr_slope(actual, lag_1) AS slope, regr_intercept(actual, lag_1) AS intercept
    FROM pairs
    WHERE settlementdate <= TIMESTAMP '2025-01-01'
    GROUP BY ALL
    HAVING count(DISTINCT lag_1) > 1
)
SELECT pairs.*, coalesce(intercept + slope * lag_1, lag_1) AS predicted
FROM pairs LEFT JOIN fits USING (metric, regionid)
WHERE settlementdate > TIMESTAMP '2025-01-01'
