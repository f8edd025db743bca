SELECT count(*) AS n_rows
FROM dispatch_prices JOIN dispatch_demand USING (settlementdate, regionid)
