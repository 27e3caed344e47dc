-- Per document: the words that lie in a window of a benchmark item, and which items those are.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), words AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), onward AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM words
), item_windows AS (
    SELECT id AS item_id, ahead FROM onward WHERE is_item AND len(ahead) = least(n_words, 10)
), document_windows AS (
    SELECT id, place, ahead, unnest((SELECT list(DISTINCT len(ahead)) FROM item_windows)) AS width
    FROM onward WHERE NOT is_item
), hit_words AS (
    SELECT id, item_id, unnest(range(place, place + len(i.ahead))) AS place
    FROM document_windows d JOIN item_windows i ON d.ahead[:width] = i.ahead
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
