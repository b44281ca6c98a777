WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place,
           CAST(floor(64 * CAST(unnest(embedding) AS DOUBLE)) AS BIGINT) AS value
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(sum(q.value * c.value) AS BIGINT) AS score
    FROM components q JOIN components c ON q.place = c.place AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
    GROUP BY ALL
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
