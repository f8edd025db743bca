WITH members AS (FROM readings JOIN network_regions USING (regionid) WHERE metric = 'price')
SELECT a.regionid AS region_a, b.regionid AS region_b, CAST(date_trunc('month', a.market_day) AS DATE) AS market_month,
       network, count(*) AS n_intervals, avg(a.reading - b.reading) AS mean_spread,
       max(abs(a.reading - b.reading)) AS max_abs_spread,
       CASE WHEN count(DISTINCT a.reading) > 1 AND count(DISTINCT b.reading) > 1
            THEN corr(a.reading, b.reading) END AS correlation
FROM members a JOIN members b USING (network, settlementdate)
WHERE a.regionid < b.regionid
GROUP BY ALL
