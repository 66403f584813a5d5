WITH codes AS (
    SELECT vec_id, array_to_string([if(x > 0 AND NOT isnan(x), '1', '0') FOR x IN embedding], '') AS signs
    FROM embeddings WHERE len(embedding) > 0),
pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id AS neighbour_id, hamming(q.signs, c.signs)::INTEGER AS distance
    FROM codes q, codes c WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id))::INTEGER AS rank,
       neighbour_id, distance
FROM pairs QUALIFY rank <= 10
