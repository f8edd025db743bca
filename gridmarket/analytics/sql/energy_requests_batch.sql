SELECT request_id, time_bucket(to_minutes(width), settlementdate - INTERVAL 5 MINUTE) AS interval_start,
       if(primary_grouping = 'network', network, regionid) AS group_name,
       sum(reading) / 12 AS energy_mwh, count(*) AS n_readings
FROM requested_regions
JOIN (VALUES ('5m', 5), ('30m', 30), ('1h', 60), ('1d', 1440)) AS widths(interval_code, width) USING (interval_code)
JOIN readings USING (regionid)
WHERE metric = 'demand' AND primary_grouping IN ('network', 'network_region')
  AND settlementdate > period_start AND settlementdate <= period_end
GROUP BY ALL
