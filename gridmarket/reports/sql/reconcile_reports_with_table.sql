WITH partners AS (
    SELECT settlementdate, regionid, intervention, list(rrp) AS prices FROM dispatch_price GROUP BY ALL
), judged AS (
    SELECT file_name, prices IS NOT NULL AS has_partner,
           coalesce(list_bool_or([abs(price - reading) <= 0.000001 FOR price IN prices]), false) AS has_match
    FROM dispatch_lines l LEFT JOIN partners USING (settlementdate, regionid, intervention)
    WHERE table_name = 'PRICE' AND reading IS NOT NULL
      AND l.settlementdate IS NOT NULL AND l.regionid IS NOT NULL AND l.intervention IS NOT NULL
)
SELECT file_name, count(*) FILTER (has_match) AS n_matched,
       count(*) FILTER (has_partner AND NOT has_match) AS n_different, count(*) FILTER (NOT has_partner) AS n_missing
FROM judged
GROUP BY ALL
