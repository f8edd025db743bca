-- Every archived line with its unquoted fields.
SELECT file_id, file_name, landed_at, line_no, line_text,
       lower(file_name) LIKE '%.csv' AS is_report,
       (length(line_text) - length(replace(line_text, '"', ''))) % 2 = 0 AS is_balanced,
       [
           CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
           FOR field IN regexp_extract_all(',' || line_text, ',((?:[^",]|"[^"]*(?:"|$))*)', 1)
       ] AS fields
FROM report_lines JOIN report_files USING (file_id)
