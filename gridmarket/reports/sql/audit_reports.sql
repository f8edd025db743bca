WITH per_file AS (
    SELECT file_id, count(*) AS n, count(*) FILTER (line_text LIKE 'D,%') AS n_data,
           list(fields) FILTER (line_text LIKE 'C,%' AND is_balanced AND len(fields) = 10) AS banners,
           list(fields) FILTER (line_text LIKE 'C,%' AND fields[2] = 'END OF REPORT') AS trailers
    FROM split_lines
    GROUP BY ALL
), chosen AS (
    SELECT *, CASE WHEN len(banners) = 1 THEN banners[1] END AS banner,
           CASE WHEN len(trailers) = 1 THEN trailers[1][3] END AS declared, banner[6] || ' ' || banner[7] AS stamp
    FROM report_files LEFT JOIN per_file USING (file_id)
)
SELECT file_name, nullif(banner[3], '') AS report_name, nullif(banner[4], '') AS publisher,
       nullif(banner[8], '') AS report_id,
       CASE WHEN regexp_full_match(stamp, '\d{4}/\d\d/\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime(stamp, '%Y/%m/%d %H:%M:%S') END AS published_at,
       coalesce(n, 0) AS n_lines, coalesce(n_data, 0) AS n_data_lines,
       CASE WHEN regexp_full_match(declared, '\d{1,9}') THEN CAST(declared AS BIGINT) END AS declared_lines,
       coalesce(declared_lines = n_lines, false) AS is_complete
FROM chosen
