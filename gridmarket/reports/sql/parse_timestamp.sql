SELECT column_name, cell.text AS raw_text,
       CASE WHEN cell.is_blank THEN 'empty' WHEN cell.as_time IS NULL THEN 'malformed' ELSE 'ok' END AS status,
       cell.as_time AS parsed, count(*) AS n_fields
FROM (
    SELECT column_name, cells[column_name] AS cell
    FROM bound_lines, unnest(['SETTLEMENTDATE', 'EFFECTIVEDATE', 'LASTCHANGED']) AS names(column_name)
    WHERE is_bound
)
WHERE cell.text IS NOT NULL
GROUP BY ALL
