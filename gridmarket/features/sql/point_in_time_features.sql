WITH issues AS (
    SELECT DISTINCT metric, regionid, issued_at
    FROM forecast_log
    WHERE metric IN ('price', 'demand') AND regionid IS NOT NULL AND issued_at IS NOT NULL
), candidates AS (
    SELECT *, {known_time: settlementdate, known_since: lastchanged, known_value: reading} AS known
    FROM published_rows
    WHERE intervention = 0 AND isfinite(reading) AND on_grid
)
SELECT i.metric, i.regionid, issued_at, unnest(max(known))
FROM issues i LEFT JOIN candidates c
  ON i.metric = c.metric AND i.regionid = c.regionid AND settlementdate <= issued_at AND lastchanged <= issued_at
GROUP BY i.metric, i.regionid, issued_at
