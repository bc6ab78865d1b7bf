SELECT turbine_id, pos // 5 AS window_no, ts AS start_ts, lead(ts, 25) OVER series AS mid_ts,
       lead(ts, 49) OVER series AS end_ts,
       (sum(is_anomaly) OVER (series ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING))::INT AS anomalous_rows,
       (anomalous_rows > 0)::INT AS label
FROM labeled_series
WINDOW series AS (PARTITION BY turbine_id ORDER BY pos)
QUALIFY pos % 5 = 0 AND end_ts IS NOT NULL
