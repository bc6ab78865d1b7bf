-- read site_model_rows as model_rows
SELECT turbine_id, ts, model AS site_id, split, anomaly_score, threshold, is_anomaly
FROM flagged_scores
