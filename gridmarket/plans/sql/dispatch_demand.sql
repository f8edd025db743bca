SELECT settlementdate, regionid, totaldemand
FROM dispatch_regionsum
WHERE intervention = 0 AND regionid IN ('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1')
  AND settlementdate > TIMESTAMP '2025-01-01' AND settlementdate <= TIMESTAMP '2025-01-07'
