-- The rows of every density model, with the model's parameters.
SELECT turbine_id AS model, *, 20 AS n_neighbors, false AS manhattan FROM feature_vectors
