WITH integers AS (
    SELECT DISTINCT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
           list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.vector, other.vector)])::BIGINT AS score
    FROM integers AS asked
    JOIN integers AS other ON len(asked.vector) = len(other.vector) AND asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
