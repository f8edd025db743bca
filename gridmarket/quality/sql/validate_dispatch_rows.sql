WITH defects AS (
    SELECT *, CASE
        WHEN settlementdate IS NULL THEN 'null_time'
        WHEN NOT on_grid THEN 'off_grid'
        WHEN network IS NULL THEN 'unknown_region'
        WHEN coalesce(intervention, -1) NOT IN (0, 1) THEN 'bad_flag'
        WHEN reading IS NULL OR NOT isfinite(reading) THEN 'bad_value'
    END AS defect
    FROM published_rows LEFT JOIN network_regions USING (regionid)
), judged AS (
    SELECT table_name, 1 AS n, coalesce(defect, if(
        row_number() OVER (PARTITION BY table_name, settlementdate, regionid, intervention, defect) = 1,
        'ok', 'superseded'
    )) AS verdict
    FROM defects
    UNION ALL
    SELECT table_name, 0,
           unnest(['null_time', 'off_grid', 'unknown_region', 'bad_flag', 'bad_value', 'superseded', 'ok'])
    FROM unnest(['dispatch_price', 'dispatch_regionsum']) AS names(table_name)
)
SELECT table_name, verdict, CAST(sum(n) AS BIGINT) AS n_rows FROM judged GROUP BY ALL
