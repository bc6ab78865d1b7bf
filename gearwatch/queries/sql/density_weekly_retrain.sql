-- read weekly_model_rows as model_rows
SELECT turbine_id, ts, model.week_start, train_rows, anomaly_score, threshold, is_anomaly
FROM flagged_scores
WHERE split = 'test' AND train_rows >= 21
