WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(words[i:i + 3], ' ') FOR i IN generate_series(1, greatest(len(words) - 3, 1))]) AS shingle
        FROM split WHERE len(words) > 0
    )
), links AS (
    SELECT one.doc_id AS node, other.doc_id AS neighbour
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS node FROM split
    UNION
    SELECT doc_id, neighbour FROM reached JOIN links USING (node)
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(node) AS component_id, doc_id = min(node) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
GROUP BY doc_id
