SELECT regionid, isodow(began) >= 6 AS is_weekend, CAST(2 * hour(began) + minute(began) // 30 AS INTEGER) AS half_hour,
       count(*) AS n_readings, avg(reading) AS mean_demand,
       list(reading ORDER BY reading)[(10 * count(*) + 99) // 100] AS p10_demand,
       list(reading ORDER BY reading)[(50 * count(*) + 99) // 100] AS p50_demand,
       list(reading ORDER BY reading)[(90 * count(*) + 99) // 100] AS p90_demand
FROM (SELECT *, settlementdate - INTERVAL 5 MINUTE AS began FROM readings WHERE metric = 'demand')
GROUP BY regionid, is_weekend, half_hour
