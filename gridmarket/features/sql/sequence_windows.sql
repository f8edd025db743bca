WITH scales AS (
    SELECT regionid, min(reading) AS low, max(reading) AS high
    FROM readings
    WHERE metric = 'demand' AND settlementdate <= TIMESTAMP '2025-01-01'
    GROUP BY ALL
    HAVING low < high
), scaled AS (
    SELECT *, (reading - low) / (high - low) AS level FROM readings JOIN scales USING (regionid) WHERE metric = 'demand'
)
SELECT regionid, settlementdate AS origin, if(settlementdate < TIMESTAMP '2025-01-01', 'train', 'test') AS split_name,
       list(level) OVER (in_order RANGE BETWEEN INTERVAL 235 MINUTE PRECEDING AND CURRENT ROW) AS inputs,
       list(level) OVER (in_order RANGE BETWEEN INTERVAL 5 MINUTE FOLLOWING AND INTERVAL 1 HOUR FOLLOWING) AS targets
FROM scaled
WINDOW in_order AS (PARTITION BY regionid ORDER BY settlementdate)
QUALIFY minute(settlementdate) = 0 AND len(inputs) = 48 AND len(targets) = 12
