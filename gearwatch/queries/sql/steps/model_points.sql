SELECT model, point, turbine_id, ts, pos, split, train_rows, manhattan,
       least(n_neighbors, train_rows - 1) AS k, list(z ORDER BY place) AS z
FROM standardized_values
GROUP BY ALL
