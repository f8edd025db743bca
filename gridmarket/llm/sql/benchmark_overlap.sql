WITH worded AS (
    SELECT is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
items AS (SELECT id, words, least(len(words), 13) AS size FROM worded WHERE is_item AND len(words) > 0),
item_windows AS (
    SELECT id AS item_id,
           unnest([array_to_string(words[i + 1 : i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM items),
stretches AS (
    SELECT id AS doc_id, size, unnest(range(len(words) - size + 1)) AS start,
           unnest([array_to_string(words[i + 1 : i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM worded, (SELECT DISTINCT size FROM items) WHERE NOT is_item),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM stretches JOIN item_windows USING (phrase)),
hits AS (
    SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256
    FROM (SELECT id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hit_words ON id = doc_id
    GROUP BY id, n_words)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM hits
