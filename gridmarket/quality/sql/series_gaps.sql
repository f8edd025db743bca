SELECT metric, regionid, earlier + INTERVAL 5 MINUTE AS gap_start, settlementdate - INTERVAL 5 MINUTE AS gap_end,
       date_diff('minute', earlier, settlementdate) // 5 - 1 AS n_missing
FROM (
    SELECT *, lag(settlementdate) OVER (PARTITION BY metric, regionid ORDER BY settlementdate) AS earlier
    FROM readings
)
WHERE n_missing > 0
