SELECT turbine_id, window_no, mid_ts, anomalous_rows, label AS label_any,
       (anomalous_rows > 25)::INT AS label_majority
FROM labeled_windows
