-- The rows of both dispatch tables.
SELECT 'dispatch_price' AS table_name, 'price' AS metric, settlementdate, regionid, intervention, lastchanged,
       rrp AS reading, epoch_us(settlementdate) % 300000000 = 0 AS on_grid
FROM dispatch_price
UNION ALL
SELECT 'dispatch_regionsum', 'demand', settlementdate, regionid, intervention, lastchanged,
       totaldemand, epoch_us(settlementdate) % 300000000 = 0
FROM dispatch_regionsum
