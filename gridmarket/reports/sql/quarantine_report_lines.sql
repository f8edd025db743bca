SELECT l.file_name, l.line_no,
       CASE
           WHEN left(l.line_text, 2) NOT IN ('C,', 'I,', 'D,') THEN 'unknown_record'
           WHEN NOT l.is_balanced THEN 'open_quote'
           WHEN l.line_text NOT LIKE 'D,%' THEN NULL
           WHEN n_headers IS NULL THEN 'no_header'
           WHEN n_headers > 1 THEN 'header_conflict'
           WHEN NOT is_full THEN 'field_count'
           WHEN list_bool_or([NOT cells[c].is_blank AND cells[c].as_time IS NULL
                              FOR c IN ['SETTLEMENTDATE', 'EFFECTIVEDATE']]) THEN 'bad_time'
           WHEN list_bool_or([NOT cells[c].is_blank AND cells[c].as_integer IS NULL
                              FOR c IN ['INTERVENTION', 'VERSIONNO']]) THEN 'bad_integer'
           WHEN list_bool_or([NOT cells[c].is_blank AND cells[c].as_number IS NULL
                              FOR c IN ['RRP', 'TOTALDEMAND', 'CUSTOMER_PORTION']]) THEN 'bad_number'
       END AS reason,
       l.line_text
FROM split_lines l LEFT JOIN bound_lines b USING (file_id, line_no)
WHERE l.is_report AND l.line_text <> '' AND reason IS NOT NULL
