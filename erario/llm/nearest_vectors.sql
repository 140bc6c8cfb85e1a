-- The five greatest inner products of every fiftieth embedding, from all products by dimension.
WITH weights AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension,
           floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, sum(q.weight * v.weight)::BIGINT AS score
    FROM weights AS q JOIN weights AS v USING (dimension)
    WHERE q.vec_id % 50 = 0 AND v.vec_id <> q.vec_id
    GROUP BY ALL
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
