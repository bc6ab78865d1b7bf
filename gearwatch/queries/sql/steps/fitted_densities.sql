WITH radii AS (
    SELECT point AS neighbor, max(distance) AS radius
    FROM ranked_neighbors WHERE for_fitting GROUP BY point
)
SELECT point, max(distance) AS k_distance, 1 / (1e-10 + avg(greatest(distance, radius))) AS density
FROM ranked_neighbors JOIN radii USING (neighbor)
WHERE for_fitting
GROUP BY point
