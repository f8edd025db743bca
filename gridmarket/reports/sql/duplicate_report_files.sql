WITH contents AS (
    SELECT file_id, file_name, landed_at, list(line_text ORDER BY line_text) AS content,
           count(*) FILTER (line_text LIKE 'D,%') AS n_data_lines
    FROM split_lines
    WHERE is_report AND left(line_text, 2) IN ('I,', 'D,')
    GROUP BY ALL
    HAVING n_data_lines > 0
)
SELECT file_name, first(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_id) AS original_name,
       n_data_lines, count(*) OVER (PARTITION BY content) AS group_size
FROM contents
QUALIFY file_name <> original_name
