WITH codes AS MATERIALIZED (
    SELECT vec_id, (len(embedding) + 7) // 8 AS n_bytes,
           [i FOR i IN range(1, len(embedding) + 1) IF embedding[i] > 0] AS ones
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x != 0]) > 0
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id AS neighbor_id,
           (len(q.ones) + len(c.ones) - 2 * len(list_intersect(q.ones, c.ones)))::INT AS distance
    FROM codes q JOIN codes c USING (n_bytes)
    WHERE q.vec_id % 50 = 0 AND q.vec_id != c.vec_id
)
SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id))::INT AS rank
FROM distances QUALIFY rank <= 10
