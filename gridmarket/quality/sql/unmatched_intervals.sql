SELECT *, n_price * n_demand AS n_joined,
       CASE WHEN n_demand = 0 THEN 'price_only' WHEN n_price = 0 THEN 'demand_only' ELSE 'multiplied' END AS issue
FROM (
    SELECT settlementdate, regionid,
           count(*) FILTER (metric = 'price') AS n_price, count(*) FILTER (metric = 'demand') AS n_demand
    FROM published_rows
    WHERE intervention = 0 AND settlementdate IS NOT NULL AND regionid IS NOT NULL
    GROUP BY ALL
)
WHERE NOT (n_price = 1 AND n_demand = 1)
