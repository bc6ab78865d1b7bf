SELECT turbine_id, ts, pos, split, anomaly_score, threshold, is_anomaly FROM flagged_scores
