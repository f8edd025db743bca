WITH intervals AS (
    SELECT table_name, regionid, settlementdate, CAST(settlementdate - INTERVAL 1 MICROSECOND AS DATE) AS market_day,
           (epoch_us(min(lastchanged)) - epoch_us(settlementdate)) / 1e6 AS delay,
           (epoch_us(max(lastchanged)) - epoch_us(settlementdate)) / 1e6 AS last_change
    FROM published_rows
    WHERE intervention = 0 AND settlementdate IS NOT NULL AND regionid IS NOT NULL AND lastchanged IS NOT NULL
    GROUP BY table_name, regionid, settlementdate
)
SELECT table_name, market_day, count(*) AS n_intervals, count(*) FILTER (delay > 300) AS n_late,
       list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_seconds,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_seconds,
       max(last_change) AS max_change_seconds
FROM intervals
GROUP BY table_name, market_day
