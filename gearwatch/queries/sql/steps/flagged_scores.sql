SELECT *, (anomaly_score >= threshold - 1e-9)::INT AS is_anomaly
FROM outlier_scores JOIN density_thresholds USING (model)
