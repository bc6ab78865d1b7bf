SELECT turbine_id, pos, ts, split, list(neighbor_pos ORDER BY place) AS neighbor_pos,
       list(distance ORDER BY place) AS distances
FROM model_points JOIN scoring_neighbors USING (point)
GROUP BY ALL
