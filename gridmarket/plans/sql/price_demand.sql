SELECT settlementdate, regionid,
       if(isnan(rrp), NULL, rrp) AS rrp, if(isnan(totaldemand), NULL, totaldemand) AS totaldemand
FROM dispatch_prices JOIN dispatch_demand USING (settlementdate, regionid)
