-- read labeled_deliveries as deliveries
SELECT turbine_id, ts, r.is_anomaly, anomaly_score AS density_score, d.is_anomaly AS density_flag,
       max_score AS reconstruction_score, flagged AS reconstruction_flag,
       density_flag | flagged AS either_flag, density_flag & flagged AS both_flag
FROM density_train d JOIN row_scores r USING (turbine_id, ts)
