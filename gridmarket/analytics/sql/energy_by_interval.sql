SELECT date_trunc('hour', settlementdate - INTERVAL 5 MINUTE) AS interval_start, regionid,
       sum(reading) / 12 AS energy_mwh, count(*) AS n_intervals
FROM readings
WHERE metric = 'demand' AND settlementdate > TIMESTAMP '2024-01-01' AND settlementdate <= TIMESTAMP '2024-01-02'
GROUP BY ALL
