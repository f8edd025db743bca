-- The forecasts that have an actual value.
SELECT f.*, market_day, reading AS actual, abs(predicted - reading) AS miss
FROM usable_forecasts f JOIN readings USING (metric, regionid, settlementdate)
