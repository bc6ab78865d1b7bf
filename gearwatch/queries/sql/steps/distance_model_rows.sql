SELECT {'turbine_id': turbine_id, 'metric': metric} AS model, *, 20 AS n_neighbors, false AS manhattan
FROM (SELECT *, unnest(['euclidean', 'canberra', 'correlation']) AS metric FROM feature_vectors)
