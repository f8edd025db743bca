WITH pairs AS (
    SELECT metric, regionid, later.market_day, earlier.reading AS x, later.reading AS y
    FROM readings later JOIN readings earlier USING (metric, regionid)
    WHERE later.settlementdate = earlier.settlementdate + INTERVAL 5 MINUTE
), fits AS (
    SELECT metric, regionid, fitted_for AS market_day, count(*) AS n_train,
           regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM (SELECT * EXCLUDE (market_day), market_day + unnest([1, 2, 3, 4, 5, 6, 7]) AS fitted_for FROM pairs)
    GROUP BY ALL
    HAVING count(*) >= 100 AND count(DISTINCT x) > 1
)
SELECT metric, regionid, market_day, n_train, count(*) AS n_test,
       avg(abs(y - intercept - slope * x)) AS mae, avg(abs(y - x)) AS naive_mae
FROM pairs JOIN fits USING (metric, regionid, market_day)
GROUP BY ALL
