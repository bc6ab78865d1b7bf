WITH cleaned AS (
    SELECT *, [if(abs(v) < 1e-9, 0, v) FOR v IN z] AS y, list_stddev_pop(y) < 1e-9 AS is_flat
    FROM model_points
), pairs AS (
    SELECT q.point, q.k, c.point AS neighbor,
           CASE WHEN q.model.metric = 'euclidean' THEN list_distance(q.z, c.z)
                WHEN q.model.metric = 'canberra' THEN list_sum(
                    [if(v = c.y[i], 0, abs(v - c.y[i]) / (abs(v) + abs(c.y[i]))) FOR v, i IN q.y])
                WHEN q.is_flat OR c.is_flat THEN (q.is_flat != c.is_flat)::DOUBLE
                ELSE list_cosine_distance(q.centred, c.centred) END AS measured,
           if(q.model.metric != 'euclidean' AND measured < 1e-9, 0, measured) AS distance
    FROM (SELECT *, [v - list_avg(y) FOR v IN y] AS centred FROM cleaned) q
    JOIN (SELECT *, [v - list_avg(y) FOR v IN y] AS centred FROM cleaned) c
        ON q.model = c.model AND c.split = 'train'
), nearest AS (
    SELECT *, row_number() OVER (PARTITION BY point ORDER BY round(distance, 9), neighbor) AS place
    FROM pairs
    QUALIFY place <= k + 1
)
SELECT *, place <= k AS for_scoring,
       neighbor != point AND k >= count(*) FILTER (neighbor != point)
           OVER (PARTITION BY point ORDER BY place) AS for_fitting
FROM nearest
