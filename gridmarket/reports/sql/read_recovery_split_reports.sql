SELECT cells['EFFECTIVEDATE'].as_time AS effectivedate, cells['VERSIONNO'].as_integer AS versionno,
       nullif(cells['SERVICE'].text, '') AS service, nullif(cells['PAYMENTTYPE'].text, '') AS paymenttype,
       cells['CUSTOMER_PORTION'].as_number AS customer_portion, cells['LASTCHANGED'].as_time AS lastchanged,
       count(DISTINCT file_name) AS n_files
FROM bound_lines
WHERE is_bound AND report_group = 'CONFIG' AND table_name = 'RECOVERY_SPLIT'
  AND (cells['EFFECTIVEDATE'].is_blank OR effectivedate IS NOT NULL)
  AND (cells['VERSIONNO'].is_blank OR versionno IS NOT NULL)
  AND (cells['CUSTOMER_PORTION'].is_blank OR customer_portion IS NOT NULL)
  AND (cells['LASTCHANGED'].is_blank OR lastchanged IS NOT NULL)
GROUP BY ALL
