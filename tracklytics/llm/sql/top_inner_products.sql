-- Every twentieth embedding against all others, by brute force.
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS cells
    FROM embeddings
    WHERE len(embedding) > 0
        AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.cells, v.cells)::BIGINT AS score
    FROM vectors q
    JOIN vectors v ON q.vec_id <> v.vec_id AND len(q.cells) = len(v.cells)
    WHERE q.vec_id % 20 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 20
