-- The groups of documents that are linked by sharing 85% of their 5-word shingles.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[start:start + 4], ' ')
        FOR start IN generate_series(1, greatest(len(words) - 4, 1))
    ]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT one.doc_id AS node, other.doc_id AS neighbour, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT node, neighbour
    FROM pairs JOIN sizes one ON one.doc_id = node JOIN sizes other ON other.doc_id = neighbour
    WHERE 100 * shared >= 85 * (one.n_shingles + other.n_shingles - shared)
), reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, neighbour FROM reached JOIN links USING (node)
)
SELECT doc_id, n_shingles, min(node) AS component_id, doc_id = min(node) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
