"""Reference DuckDB SQL for some of the queries, written for clarity rather than scale."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::double)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::bigint AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id != c.vec_id
)
SELECT
    query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::int AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""
