WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), queries AS (
    SELECT DISTINCT * FROM vectors WHERE vec_id % 100 = 0
), scores AS (
    SELECT queries.vec_id AS query_id, vectors.vec_id,
        list_dot_product(queries.vector, vectors.vector)::BIGINT AS score
    FROM queries JOIN vectors ON queries.vec_id <> vectors.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 10
