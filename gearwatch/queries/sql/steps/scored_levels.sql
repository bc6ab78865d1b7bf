SELECT turbine_id, 'window' AS level, label AS truth, error AS score, threshold, flagged
FROM window_scores
UNION ALL
SELECT turbine_id, 'row', is_anomaly, max_score, threshold, flagged FROM row_scores
