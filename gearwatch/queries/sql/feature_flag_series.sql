SELECT f.* EXCLUDE (pos, particle_count, is_anomaly), f.is_anomaly, flagged
FROM reconstruction_preprocess f JOIN row_scores USING (turbine_id, ts)
