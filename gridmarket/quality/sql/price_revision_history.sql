WITH publications AS (
    SELECT regionid, settlementdate, lastchanged, max(rrp) AS rrp
    FROM dispatch_price
    WHERE intervention = 0 AND isfinite(dispatch_price.rrp)
      AND settlementdate IS NOT NULL AND regionid IS NOT NULL AND lastchanged IS NOT NULL
    GROUP BY ALL
), changes AS (
    FROM publications
    QUALIFY rrp IS DISTINCT FROM lag(rrp) OVER (PARTITION BY regionid, settlementdate ORDER BY lastchanged)
)
SELECT regionid, settlementdate, CAST(row_number() OVER in_order AS INTEGER) AS version_no, rrp,
       lastchanged AS known_from, lead(lastchanged) OVER in_order AS known_until
FROM changes
WINDOW in_order AS (PARTITION BY regionid, settlementdate ORDER BY lastchanged)
QUALIFY count(*) OVER (PARTITION BY regionid, settlementdate) > 1
