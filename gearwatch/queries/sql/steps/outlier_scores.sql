WITH factors AS (
    SELECT n.point, avg(d.density) * (1e-10 + avg(greatest(n.distance, d.k_distance))) AS anomaly_score
    FROM scoring_neighbors n JOIN fitted_densities d ON d.point = n.neighbor
    GROUP BY n.point
)
SELECT model, turbine_id, ts, pos, split, train_rows, anomaly_score
FROM model_points JOIN factors USING (point)
