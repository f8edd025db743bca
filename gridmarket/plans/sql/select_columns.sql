SELECT settlementdate, regionid, rrp, intervention FROM dispatch_price
