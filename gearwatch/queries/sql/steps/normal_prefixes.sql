SELECT turbine_id, count(*) AS total_rows, min(ts) FILTER (is_anomaly = 1) AS first_anomaly_ts,
       coalesce(min(pos) FILTER (is_anomaly = 1), total_rows) AS normal_rows,
       floor(normal_rows * 0.9::DOUBLE)::BIGINT AS train_rows, normal_rows - train_rows AS val_rows
FROM labeled_series
GROUP BY turbine_id
