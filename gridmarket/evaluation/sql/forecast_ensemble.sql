WITH weights AS (
    SELECT model_name, metric, regionid, 1 / (0.001 + avg(miss)) AS weight
    FROM scored_forecasts
    WHERE settlementdate <= TIMESTAMP '2025-01-01'
    GROUP BY ALL
), kept AS (
    FROM usable_forecasts
    WHERE issued_at > TIMESTAMP '2025-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY model_name, metric, regionid, issued_at, settlementdate ORDER BY run_id DESC, predicted DESC
    ) = 1
)
SELECT metric, regionid, issued_at, settlementdate, sum(weight * predicted) / sum(weight) AS blended,
       count(*) AS n_models
FROM kept JOIN weights USING (model_name, metric, regionid)
GROUP BY ALL
