WITH usable AS (
    SELECT vec_id, min(list_transform(embedding, lambda x: floor(64 * x::DOUBLE))) AS steps
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    GROUP BY vec_id
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.steps, other.steps)::BIGINT AS score
    FROM usable AS asked JOIN usable AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
