SELECT turbine_id, ts, pos, is_anomaly,
       avg(is_anomaly) OVER (PARTITION BY turbine_id ORDER BY pos ROWS 143 PRECEDING) AS anomaly_rate
FROM density_train
