SELECT p.*, s.ts AS val_start_ts,
       if(train_rows < 50, 0, 1 + (train_rows - 50) // 5) AS train_windows,
       if(val_rows < 50, 0, 1 + (val_rows - 50) // 5) AS val_windows,
       CASE WHEN normal_rows = 0 THEN 'no_normal_rows'
            WHEN train_windows = 0 THEN 'no_training_window'
            WHEN val_windows = 0 THEN 'no_validation_window'
            ELSE 'ok' END AS status
FROM normal_prefixes p
LEFT JOIN labeled_series s ON s.turbine_id = p.turbine_id AND pos = if(val_rows > 0, train_rows, -1)
