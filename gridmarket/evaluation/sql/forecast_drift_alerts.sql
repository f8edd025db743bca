WITH days AS (
    SELECT model_name, metric, regionid, market_day, count(*) AS n, sum(miss) AS total
    FROM scored_forecasts
    GROUP BY ALL
)
SELECT model_name, metric, regionid, own.market_day, own.n AS n_scored, own.total / own.n AS mae,
       CAST(sum(earlier.n) AS BIGINT) AS n_prior, sum(earlier.total) / sum(earlier.n) AS prior_mae
FROM days own JOIN days earlier USING (model_name, metric, regionid)
WHERE own.market_day - earlier.market_day BETWEEN 1 AND 7
GROUP BY model_name, metric, regionid, own.market_day, own.n, own.total
HAVING n_scored >= 12 AND n_prior >= 12 AND mae > 2 * prior_mae
