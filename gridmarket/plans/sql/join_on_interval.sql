SELECT p.settlementdate, p.regionid, rrp, totaldemand
FROM dispatch_price p JOIN dispatch_regionsum d
  ON p.settlementdate IS NOT DISTINCT FROM d.settlementdate AND p.regionid IS NOT DISTINCT FROM d.regionid
WHERE p.intervention = 0 AND d.intervention = 0
