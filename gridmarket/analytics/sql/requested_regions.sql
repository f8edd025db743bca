-- Each request with its parsed bounds, once for every region it wants.
SELECT *, bounds[1] AS period_start, bounds[2] AS period_end
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(bound, '(\d{4}-\d\d-\d\dT|\d{4}/\d\d/\d\d )([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
              AND NOT starts_with(bound, '0000')
             THEN try_strptime(bound, ['%Y-%m-%dT%H:%M:%S', '%Y/%m/%d %H:%M:%S']) END
        FOR bound IN [date_start, date_end]
    ] AS bounds
    FROM energy_requests
) JOIN network_regions USING (network)
WHERE regionids IS NULL OR list_contains(regionids, regionid)
