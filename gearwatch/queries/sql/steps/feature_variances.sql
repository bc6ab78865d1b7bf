SELECT turbine_id, window_no, mid_ts, end_ts, label, is_training, feature, var_pop(z) AS error
FROM window_values
GROUP BY ALL
