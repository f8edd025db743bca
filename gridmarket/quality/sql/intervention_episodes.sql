WITH current AS (
    FROM published_rows
    WHERE metric = 'price' AND intervention IN (0, 1) AND isfinite(reading) AND regionid IS NOT NULL AND on_grid
    QUALIFY row_number() OVER (
        PARTITION BY regionid, settlementdate, intervention ORDER BY lastchanged DESC NULLS LAST, reading DESC
    ) = 1
), flagged AS (
    SELECT regionid, settlementdate, f.reading - n.reading AS difference,
           settlementdate - to_minutes(5 * row_number() OVER (PARTITION BY regionid ORDER BY settlementdate)) AS episode
    FROM (FROM current WHERE intervention = 1) f
    LEFT JOIN (FROM current WHERE intervention = 0) n USING (regionid, settlementdate)
)
SELECT regionid, min(settlementdate) AS episode_start, max(settlementdate) AS episode_end, count(*) AS n_intervals,
       count(*) - count(difference) AS n_lost, avg(difference) AS mean_difference
FROM flagged
GROUP BY regionid, episode
