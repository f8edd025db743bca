SELECT regionid, settlementdate AS latest_time, reading AS latest_rrp,
       lead(settlementdate) OVER newest_first AS previous_time, lead(reading) OVER newest_first AS previous_rrp
FROM readings
WHERE metric = 'price'
WINDOW newest_first AS (PARTITION BY regionid ORDER BY settlementdate DESC)
QUALIFY row_number() OVER newest_first = 1
