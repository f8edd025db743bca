SELECT regionid, market_day, first(rrp ORDER BY settlementdate) AS open_rrp, max(rrp) AS high_rrp, min(rrp) AS low_rrp,
       last(rrp ORDER BY settlementdate) AS close_rrp, avg(rrp) AS mean_rrp,
       sum(rrp * totaldemand) FILTER (totaldemand > 0) / sum(totaldemand) FILTER (totaldemand > 0) AS weighted_rrp,
       count(*) AS n_intervals, count(*) FILTER (rrp < 0) AS n_negative, count(*) FILTER (rrp > 300) AS n_spikes
FROM paired_readings
WHERE rrp IS NOT NULL
GROUP BY ALL
