WITH spikes AS (
    SELECT regionid, settlementdate, max(rrp) AS peak,
           settlementdate - lag(settlementdate) OVER (PARTITION BY regionid ORDER BY settlementdate) AS lull
    FROM dispatch_price
    WHERE intervention = 0 AND isfinite(rrp) AND rrp > 300 AND settlementdate IS NOT NULL AND regionid IS NOT NULL
    GROUP BY regionid, settlementdate
)
SELECT regionid, min(settlementdate) AS episode_start, max(settlementdate) AS episode_end, count(*) AS n_intervals,
       max(peak) AS peak_rrp
FROM (
    SELECT *,
           count(*) FILTER (lull > INTERVAL 30 MINUTE) OVER (PARTITION BY regionid ORDER BY settlementdate) AS episode
    FROM spikes
)
GROUP BY regionid, episode
