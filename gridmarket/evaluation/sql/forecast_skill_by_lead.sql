SELECT model_name, f.metric, (epoch_us(f.settlementdate) - epoch_us(issued_at) + 299999999) // 300000000 AS lead_steps,
       count(*) AS n_scored, avg(miss) AS mae, avg(abs(reading - actual)) AS baseline_mae,
       avg(miss) / nullif(avg(abs(reading - actual)), 0) AS relative_mae
FROM scored_forecasts f
ASOF JOIN readings r ON f.metric = r.metric AND f.regionid = r.regionid AND issued_at >= r.settlementdate
GROUP BY ALL
