SELECT CASE grouping(network, regionid) WHEN 0 THEN 'region' WHEN 1 THEN 'network' ELSE 'market' END AS area_level,
       coalesce(regionid, network, 'ALL') AS area_name, grain, period_start,
       sum(reading) / 12 AS energy_mwh, count(*) AS n_readings
FROM (
    SELECT *, CAST(date_trunc(grain, market_day) AS DATE) AS period_start
    FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM readings JOIN network_regions USING (regionid))
    WHERE metric = 'demand'
)
GROUP BY grain, period_start, ROLLUP (network, regionid)
