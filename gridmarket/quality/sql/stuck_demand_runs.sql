SELECT regionid, min(settlementdate) AS run_start, max(settlementdate) AS run_end, count(*) AS n_intervals,
       reading AS totaldemand
FROM (
    SELECT *, settlementdate - to_minutes(5 * row_number() OVER same_value) AS run
    FROM readings
    WHERE metric = 'demand'
    WINDOW same_value AS (PARTITION BY regionid, reading ORDER BY settlementdate)
)
GROUP BY regionid, reading, run
HAVING count(*) >= 6
