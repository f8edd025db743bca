SELECT network, date_trunc('hour', settlementdate - INTERVAL 5 MINUTE) AS interval_start,
       sum(reading) / 12 AS energy_mwh, count(*) AS n_readings
FROM readings JOIN network_regions USING (regionid)
WHERE metric = 'demand'
GROUP BY ALL
