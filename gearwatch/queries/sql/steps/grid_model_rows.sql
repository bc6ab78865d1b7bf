SELECT {'turbine_id': turbine_id, 'n_neighbors': n_neighbors} AS model, *, false AS manhattan
FROM (SELECT *, unnest([10, 20, 25, 50]) AS n_neighbors FROM feature_vectors)
