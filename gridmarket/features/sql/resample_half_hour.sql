SELECT regionid, time_bucket(INTERVAL 30 MINUTE, settlementdate + INTERVAL 25 MINUTE) AS period_end,
       avg(rrp) AS mean_rrp, avg(totaldemand) AS mean_demand, count(rrp) AS n_price, count(totaldemand) AS n_demand
FROM paired_readings
GROUP BY ALL
