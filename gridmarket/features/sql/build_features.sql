WITH grid AS (
    SELECT metric, regionid,
           unnest(generate_series(min(settlementdate), max(settlementdate), INTERVAL 5 MINUTE)) AS moment
    FROM readings
    GROUP BY metric, regionid
)
SELECT g.metric, g.regionid, moment AS settlementdate, reading, moment <> r.settlementdate AS is_filled,
       lag(reading, 1) OVER in_order AS lag_1, lag(reading, 12) OVER in_order AS lag_12,
       lag(reading, 288) OVER in_order AS lag_288,
       avg(reading) OVER (in_order ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS mean_12,
       stddev_samp(reading) OVER (in_order ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS std_12,
       CAST(hour(moment) AS INTEGER) AS hour_of_day, CAST(isodow(moment) AS INTEGER) AS iso_weekday
FROM grid g ASOF JOIN readings r ON g.metric = r.metric AND g.regionid = r.regionid AND moment >= r.settlementdate
WINDOW in_order AS (PARTITION BY g.metric, g.regionid ORDER BY moment)
