WITH linked AS (
    SELECT *, lead(reading) OVER in_order AS next_reading,
           date_diff('minute', settlementdate, lead(settlementdate) OVER in_order) // 5 AS distance
    FROM readings
    WHERE metric = 'demand'
    WINDOW in_order AS (PARTITION BY regionid ORDER BY settlementdate)
)
SELECT regionid, settlementdate, reading AS totaldemand, false AS is_interpolated FROM linked
UNION ALL
SELECT regionid, settlementdate + to_minutes(5 * k), reading + (next_reading - reading) * k / distance, true
FROM (SELECT *, unnest(range(1, distance)) AS k FROM linked WHERE distance BETWEEN 2 AND 13)
