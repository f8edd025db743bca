WITH chosen AS (
    FROM usable_forecasts
    QUALIFY row_number() OVER (
        PARTITION BY metric, regionid, settlementdate ORDER BY issued_at DESC, run_id DESC, predicted DESC, model_name
    ) = 1
)
SELECT metric, regionid, settlementdate, network, reading AS actual, predicted, model_name, issued_at
FROM (FROM readings FULL JOIN chosen USING (metric, regionid, settlementdate))
LEFT JOIN network_regions USING (regionid)
