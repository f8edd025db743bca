SELECT settlementdate, regionid,
       if(isnan(rrp), NULL, rrp) AS rrp, if(isnan(totaldemand), NULL, totaldemand) AS totaldemand,
       CAST(year(settlementdate) * 100 + month(settlementdate) AS INTEGER) AS ym
FROM dispatch_price JOIN dispatch_regionsum USING (settlementdate, regionid, intervention)
WHERE intervention = 0
