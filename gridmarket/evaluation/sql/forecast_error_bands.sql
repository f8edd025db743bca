WITH bands AS (
    SELECT model_name, metric, regionid, count(*) AS n_calibration,
           list(miss ORDER BY miss)[(9 * (count(*) + 1) + 9) // 10] AS half_width
    FROM scored_forecasts
    WHERE settlementdate <= TIMESTAMP '2025-01-01'
    GROUP BY model_name, metric, regionid
    HAVING count(*) >= 20
)
SELECT bands.*, count(miss) AS n_test, count(*) FILTER (miss <= half_width + 0.000001) AS n_covered
FROM bands
LEFT JOIN (FROM scored_forecasts WHERE issued_at > TIMESTAMP '2025-01-01') USING (model_name, metric, regionid)
GROUP BY ALL
