SELECT regionid, settlementdate, reading AS totaldemand, local_median,
       list_median([abs(other - local_median) FOR other IN neighbours]) AS local_mad
FROM (
    SELECT *, list(reading) OVER nearby AS neighbours, median(reading) OVER nearby AS local_median
    FROM readings
    WHERE metric = 'demand'
    WINDOW nearby AS (
        PARTITION BY regionid ORDER BY settlementdate
        RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 30 MINUTE FOLLOWING
    )
)
WHERE len(neighbours) >= 7 AND local_mad > 0 AND abs(reading - local_median) > 5 * 1.4826 * local_mad
