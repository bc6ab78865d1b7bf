SELECT site_id AS model, v.*, 20 AS n_neighbors, false AS manhattan
FROM feature_vectors v JOIN turbines USING (turbine_id)
WHERE site_id IS NOT NULL
