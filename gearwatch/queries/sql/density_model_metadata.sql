SELECT turbine_id,
       (SELECT base_features FROM density_feature_names) AS base_features,
       (SELECT feature_columns FROM density_feature_names) AS feature_columns,
       60 AS rolling_window, 0.01::DOUBLE AS contamination,
       least(20, count(*) FILTER (split = 'train') - 1)::INT AS neighbor_count,
       count(*) AS scored_rows, count(*) FILTER (split = 'train') AS train_end,
       count(*) FILTER (split != 'test') AS val_end, threshold
FROM density_train
GROUP BY turbine_id, threshold
