-- The reports' data lines. Each struct in "cells" has a wanted column's text and that text read as each type.
WITH headers AS (
    SELECT file_id, fields[2:4] AS layout, count(DISTINCT line_text) AS n_headers, min(fields) AS header
    FROM split_lines
    WHERE line_text LIKE 'I,%' AND len(fields) >= 4
    GROUP BY ALL
), texts AS (
    SELECT l.*, fields[2] AS report_group, fields[3] AS table_name, n_headers, len(fields) = len(header) AS is_full,
           [
               {name: name, text: fields[4 + list_position(header[5:], name)]}
               FOR name IN [
                   'SETTLEMENTDATE', 'REGIONID', 'INTERVENTION', 'RRP', 'TOTALDEMAND', 'LASTCHANGED',
                   'EFFECTIVEDATE', 'VERSIONNO', 'SERVICE', 'PAYMENTTYPE', 'CUSTOMER_PORTION', 'AVAILABLEGENERATION'
               ]
           ] AS named
    FROM split_lines l LEFT JOIN headers h ON l.file_id = h.file_id AND l.fields[2:4] = h.layout
    WHERE is_report AND line_text LIKE 'D,%'
)
SELECT * EXCLUDE (named, fields), coalesce(is_balanced AND n_headers = 1 AND is_full, false) AS is_bound,
       map_from_entries([
           (cell.name, {
               text: cell.text,
               is_blank: coalesce(cell.text, '') = '',
               as_time: CASE WHEN regexp_full_match(cell.text, '\d{4}/\d\d/\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                              AND NOT starts_with(cell.text, '0000')
                             THEN try_strptime(cell.text, '%Y/%m/%d %H:%M:%S') END,
               as_integer: CASE WHEN regexp_full_match(cell.text, '\d{1,9}') THEN CAST(cell.text AS INTEGER) END,
               as_number: CASE WHEN regexp_full_match(cell.text, '-?\d+(\.\d+)?') THEN CAST(cell.text AS DOUBLE) END
           })
           FOR cell IN named
       ]) AS cells
FROM texts
