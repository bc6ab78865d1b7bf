-- Every row against every training row of its model; no model has more than 50 neighbours.
WITH pairs AS (
    SELECT q.point, q.k, c.point AS neighbor, c.pos AS neighbor_pos,
           CASE WHEN q.manhattan THEN list_sum([abs(v - c.z[i]) FOR v, i IN q.z])
                ELSE list_distance(q.z, c.z) END AS distance
    FROM model_points q JOIN model_points c ON q.model = c.model AND c.split = 'train'
), nearest AS (
    SELECT *, row_number() OVER (PARTITION BY point ORDER BY round(distance, 9), neighbor) AS place
    FROM pairs
    QUALIFY place <= 51
)
SELECT *, place <= k AS for_scoring,
       neighbor != point AND k >= count(*) FILTER (neighbor != point)
           OVER (PARTITION BY point ORDER BY place) AS for_fitting
FROM nearest
