WITH targets AS (
    SELECT metric, regionid, step_no, last_time + to_minutes(5 * step_no) AS settlementdate
    FROM (
        SELECT metric, regionid, max(settlementdate) AS last_time, CAST(unnest(range(1, 289)) AS INTEGER) AS step_no
        FROM readings
        GROUP BY metric, regionid
    )
)
SELECT t.*, arg_max(reading, r.settlementdate) AS predicted, max(r.settlementdate) AS source_time
FROM targets t LEFT JOIN readings r
  ON t.metric = r.metric AND t.regionid = r.regionid AND CAST(t.settlementdate AS TIME) = CAST(r.settlementdate AS TIME)
GROUP BY ALL
