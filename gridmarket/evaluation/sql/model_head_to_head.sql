WITH kept AS (
    FROM scored_forecasts
    QUALIFY row_number() OVER (
        PARTITION BY model_name, metric, regionid, issued_at, settlementdate ORDER BY run_id DESC, predicted DESC
    ) = 1
)
SELECT metric, a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_cases,
       avg(a.miss) AS mae_a, avg(b.miss) AS mae_b,
       count(*) FILTER (b.miss - a.miss > 0.000001) AS wins_a, count(*) FILTER (a.miss - b.miss > 0.000001) AS wins_b
FROM kept a JOIN kept b USING (metric, regionid, issued_at, settlementdate)
WHERE a.model_name < b.model_name
GROUP BY ALL
