WITH placed AS (
    SELECT regionid, reading, row_number() OVER highest_first AS place, count(*) OVER highest_first AS n_at_or_above
    FROM readings
    WHERE metric = 'price'
    WINDOW highest_first AS (PARTITION BY regionid ORDER BY reading DESC)
), shares AS (
    SELECT regionid, count(*) AS n, CAST(unnest(range(1, 101)) AS INTEGER) AS pct FROM placed GROUP BY regionid
)
SELECT s.regionid, pct, reading AS rrp, n_at_or_above
FROM shares s JOIN placed p ON s.regionid = p.regionid AND place = (pct * n + 99) // 100
