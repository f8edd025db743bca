SELECT a.metric, a.regionid, lag_steps, count(b.reading) AS n_pairs,
       CASE WHEN count(DISTINCT b.reading) > 1 AND count(DISTINCT a.reading) FILTER (b.reading IS NOT NULL) > 1
            THEN corr(a.reading, b.reading) END AS correlation
FROM (SELECT *, unnest([1, 2, 3, 6, 12, 24, 48, 144, 288, 576, 2016]) AS lag_steps FROM readings) a
LEFT JOIN readings b
  ON a.metric = b.metric AND a.regionid = b.regionid AND b.settlementdate = a.settlementdate + to_minutes(5 * lag_steps)
GROUP BY ALL
