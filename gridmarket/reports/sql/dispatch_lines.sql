-- The accepted price and demand lines, typed.
SELECT file_name, table_name, moment.as_time AS settlementdate, nullif(region.text, '') AS regionid,
       flag.as_integer AS intervention, amount.as_number AS reading
FROM (
    SELECT file_name, table_name, cells['SETTLEMENTDATE'] AS moment, cells['REGIONID'] AS region,
           cells['INTERVENTION'] AS flag, cells[if(table_name = 'PRICE', 'RRP', 'TOTALDEMAND')] AS amount
    FROM bound_lines
    WHERE is_bound AND report_group = 'DISPATCH' AND table_name IN ('PRICE', 'REGIONSUM')
)
WHERE (moment.is_blank OR settlementdate IS NOT NULL) AND (flag.is_blank OR intervention IS NOT NULL)
  AND (amount.is_blank OR reading IS NOT NULL)
