SELECT turbine_id, pos, ts, k::INT AS neighbor_count, k_distance, density
FROM model_points JOIN fitted_densities USING (point)
WHERE split = 'train'
