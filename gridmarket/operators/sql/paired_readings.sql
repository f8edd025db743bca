-- Price and demand side by side, wherever either exists.
SELECT regionid, settlementdate, market_day,
       max(reading) FILTER (metric = 'price') AS rrp, max(reading) FILTER (metric = 'demand') AS totaldemand
FROM readings
GROUP BY ALL
