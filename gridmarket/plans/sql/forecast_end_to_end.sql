WITH pairs AS (
    SELECT regionid, metric, reading AS y, settlementdate <= TIMESTAMP '2025-01-01' AS is_training,
           lag(reading) OVER (PARTITION BY regionid, metric ORDER BY settlementdate) AS x
    FROM (FROM readings QUALIFY count(*) OVER (PARTITION BY regionid, settlementdate) = 2)
    QUALIFY x IS NOT NULL
), fits AS (
    SELECT regionid, metric, count(*) FILTER (is_training) AS n_train,
           if(count(DISTINCT x) FILTER (is_training) > 1, regr_slope(y, x) FILTER (is_training), 1) AS slope,
           if(count(DISTINCT x) FILTER (is_training) > 1, regr_intercept(y, x) FILTER (is_training), 0) AS intercept
    FROM pairs
    GROUP BY ALL
)
SELECT regionid, metric, n_train, count(*) AS n_test, slope, intercept, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse, 100 * avg(abs(miss / nullif(y, 0))) AS mape
FROM (SELECT *, intercept + slope * x - y AS miss FROM pairs JOIN fits USING (regionid, metric) WHERE NOT is_training)
GROUP BY ALL
