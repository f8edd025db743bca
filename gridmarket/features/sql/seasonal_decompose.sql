WITH trended AS (
    SELECT regionid, settlementdate, reading AS totaldemand,
           CASE WHEN count(*) OVER centred >= 260 THEN avg(reading) OVER centred END AS trend
    FROM readings
    WHERE metric = 'demand'
    WINDOW centred AS (
        PARTITION BY regionid ORDER BY settlementdate
        RANGE BETWEEN INTERVAL 715 MINUTE PRECEDING AND INTERVAL 12 HOUR FOLLOWING
    )
)
SELECT *, avg(totaldemand - trend) OVER (PARTITION BY regionid, CAST(settlementdate AS TIME)) AS seasonal,
       totaldemand - trend - seasonal AS remainder
FROM trended
