WITH RECURSIVE points AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids AS (
    SELECT 0 AS round, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster,
           point AS centroid
    FROM points QUALIFY cluster < 16
    UNION ALL
    SELECT round + 1, cluster, coalesce(mean, centroid)
    FROM centroids LEFT JOIN (
        SELECT cluster, list(component ORDER BY place) AS mean
        FROM (
            SELECT cluster, place, floor(sum(point[place]) / count(*))::BIGINT AS component
            FROM (
                SELECT point, arg_min(
                    cluster, (list_sum([(x - centroid[i]) ** 2 FOR x, i IN point]), cluster)
                ) AS cluster
                FROM points, centroids GROUP BY vec_id, point
            ), range(1, 65) AS places(place)
            GROUP BY ALL
        ) GROUP BY cluster
    ) USING (cluster)
    WHERE round < 3
), members AS (
    SELECT *, list_sum([(x - centroid[i]) ** 2 FOR x, i IN point])::BIGINT AS distance
    FROM points, centroids WHERE round = 3
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance,
       sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(distance) OVER ()::BIGINT AS inertia,
       sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM members
