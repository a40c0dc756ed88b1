-- The groups of vectors that are linked by a cosine of 0.95 or more.
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS numbers FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(number), false) FOR number IN embedding])
        AND list_bool_or([number <> 0 FOR number IN embedding])
), links AS MATERIALIZED (
    SELECT one.vec_id AS node, other.vec_id AS neighbour
    FROM usable one JOIN usable other ON len(one.numbers) = len(other.numbers)
    WHERE node <> neighbour AND list_cosine_similarity(one.numbers, other.numbers) >= 0.95
), reached(vec_id, node) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, neighbour FROM reached JOIN links USING (node)
)
SELECT
    vec_id, (SELECT count(*) FROM links WHERE links.node = vec_id) AS n_links,
    min(node) AS component_id, vec_id = min(node) AS kept
FROM reached GROUP BY vec_id
