SELECT turbine_id, window_no, feature, error FROM feature_variances
