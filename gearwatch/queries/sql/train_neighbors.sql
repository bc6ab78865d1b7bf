SELECT turbine_id, pos, ts, list(neighbor_pos ORDER BY place) AS neighbor_pos,
       list(distance ORDER BY place) AS distances
FROM model_points JOIN fitting_neighbors USING (point)
WHERE split = 'train'
GROUP BY ALL
