WITH vectors AS (
    SELECT vec_id, [floor(1024 * component::DOUBLE) FOR component IN embedding] AS vector
    FROM embeddings
    WHERE len([1 FOR component IN embedding IF isfinite(component)]) = len(embedding)
),
scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id != other.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
