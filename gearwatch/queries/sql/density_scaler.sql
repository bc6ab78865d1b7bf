SELECT DISTINCT turbine_id, (SELECT feature_columns FROM density_feature_names)[place] AS feature,
       train_rows, mean, deviation, divisor
FROM standardized_values
