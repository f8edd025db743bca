SELECT rank() OVER (ORDER BY settlementdate NULLS LAST, regionid NULLS LAST) AS sort_position,
       settlementdate, regionid, rrp, intervention
FROM dispatch_price
