SELECT turbine_id, window_no,
       row_number() OVER (PARTITION BY turbine_id ORDER BY window_no) - 1 AS sample_no,
       start_ts, end_ts, coalesce(first_anomaly_ts < start_ts, false) AS after_fault
FROM labeled_windows JOIN normal_prefixes USING (turbine_id)
WHERE label = 0
