WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, true, text FROM benchmark
), split AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM split WHERE is_item AND len(words) > 0
), document_windows AS (
    SELECT doc_id, size, unnest(generate_series(1, len(words) - size + 1)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN generate_series(1, len(words) - size + 1)]) AS phrase
    FROM split JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(words)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM document_windows NATURAL JOIN item_windows)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
