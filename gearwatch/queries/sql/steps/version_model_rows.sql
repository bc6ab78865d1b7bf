SELECT {'turbine_id': turbine_id, 'version': version} AS model, *,
       [20, 25][version] AS n_neighbors, false AS manhattan
FROM (SELECT *, unnest([1, 2]) AS version FROM feature_vectors)
