-- The distinct, complete forecasts that were issued in time.
SELECT DISTINCT *
FROM forecast_log
WHERE COLUMNS(*) IS NOT NULL AND isfinite(predicted) AND issued_at < settlementdate
