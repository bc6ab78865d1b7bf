SELECT model, quantile_cont(anomaly_score, 0.99) AS threshold
FROM outlier_scores WHERE split = 'train' GROUP BY model
