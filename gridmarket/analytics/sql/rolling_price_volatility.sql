SELECT regionid, settlementdate, count(*) OVER one_day AS n_day, stddev_samp(reading) OVER one_day AS day_std,
       max(reading) OVER one_day AS day_max, count(*) OVER one_week AS n_week, avg(reading) OVER one_week AS week_mean
FROM readings
WHERE metric = 'price'
WINDOW one_day AS (PARTITION BY regionid ORDER BY settlementdate RANGE INTERVAL '23 hours 55 minutes' PRECEDING),
       one_week AS (PARTITION BY regionid ORDER BY settlementdate RANGE INTERVAL '167 hours 55 minutes' PRECEDING)
