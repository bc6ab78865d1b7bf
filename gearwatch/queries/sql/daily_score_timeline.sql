SELECT turbine_id, ts::DATE AS score_date, count(*) AS row_count, sum(is_anomaly)::BIGINT AS anomalies,
       min(anomaly_score) AS min_score, avg(anomaly_score) AS mean_score,
       max(anomaly_score) AS max_score, threshold, arg_max(split, ts) AS last_split
FROM density_train
GROUP BY ALL
