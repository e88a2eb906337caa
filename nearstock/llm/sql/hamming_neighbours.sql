WITH codes AS (
    SELECT vec_id,
        array_to_string(list_transform(embedding, lambda x: CASE WHEN x > 0 AND NOT isnan(x) THEN '1' ELSE '0' END), '') AS signs
    FROM embeddings
    WHERE len(embedding) > 0
), padded AS (
    SELECT vec_id, rpad(signs, (max(length(signs)) OVER ())::INTEGER, '0')::BIT AS code FROM codes
), pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id AS neighbour_id, bit_count(xor(q.code, c.code))::INTEGER AS distance
    FROM padded q, padded c
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id))::INTEGER AS rank,
    neighbour_id, distance
FROM pairs
QUALIFY rank <= 10
