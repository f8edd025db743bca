SELECT regionid, CAST(1 + 10 * n_lower // n AS INTEGER) AS decile, count(*) AS n_intervals,
       min(totaldemand) AS min_demand, max(totaldemand) AS max_demand, avg(rrp) AS mean_rrp, median(rrp) AS median_rrp,
       count(*) FILTER (rrp > 300) AS n_spikes
FROM (
    SELECT *, rank() OVER (PARTITION BY regionid ORDER BY totaldemand) - 1 AS n_lower,
           count(*) OVER (PARTITION BY regionid) AS n
    FROM paired_readings
    WHERE rrp IS NOT NULL AND totaldemand IS NOT NULL
)
GROUP BY ALL
