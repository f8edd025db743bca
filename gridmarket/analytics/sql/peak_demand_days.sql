WITH peaks AS (
    SELECT *, CAST(date_trunc('month', market_day) AS DATE) AS market_month
    FROM paired_readings
    WHERE totaldemand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY regionid, market_day ORDER BY totaldemand DESC, settlementdate) = 1
)
SELECT regionid, market_month, CAST(row_number() OVER highest_first AS INTEGER) AS day_rank,
       settlementdate AS peak_time, totaldemand AS peak_demand, rrp
FROM peaks
WINDOW highest_first AS (PARTITION BY regionid, market_month ORDER BY totaldemand DESC, market_day)
QUALIFY day_rank <= 3
