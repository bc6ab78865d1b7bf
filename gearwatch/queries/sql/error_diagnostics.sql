SELECT turbine_id, threshold, count(*) FILTER (is_training) AS train_windows,
       min(error) FILTER (is_training) AS train_min, avg(error) FILTER (is_training) AS train_mean,
       max(error) FILTER (is_training) AS train_max, count(*) AS eval_windows,
       min(error) AS eval_min, avg(error) AS eval_mean, max(error) AS eval_max,
       count(*) FILTER (label = 0) AS normal_windows, avg(flagged) FILTER (label = 0) AS normal_fpr,
       normal_fpr < 0.01 AS meets_target
FROM window_scores
GROUP BY turbine_id, threshold
