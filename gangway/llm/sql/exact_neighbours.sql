-- For every hundredth vector, the ten others with the highest inner product in steps of 1/1024.
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM embeddings
    WHERE len(list_filter(embedding, lambda value: isfinite(value))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, candidate.vec_id, sum(query.weight * candidate.weight)::BIGINT AS score
    FROM components AS query JOIN components AS candidate USING (place)
    WHERE query.vec_id % 100 = 0 AND candidate.vec_id != query.vec_id
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
