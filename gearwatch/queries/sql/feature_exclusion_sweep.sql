WITH errors AS (
    SELECT turbine_id, label, is_training, feature AS excluded,
           (sum(error) OVER (PARTITION BY turbine_id, window_no) - error) / 14 AS score
    FROM feature_variances
    UNION ALL
    SELECT turbine_id, label, is_training, unnest(['none', 'all']), avg(error)
    FROM feature_variances GROUP BY turbine_id, window_no, label, is_training
), flags AS (
    SELECT *, quantile_cont(if(is_training, score, NULL), 0.999)
                  OVER (PARTITION BY turbine_id, excluded) AS threshold,
           (score > threshold + 1e-9)::INT AS flagged
    FROM errors
), counts AS (
    SELECT turbine_id, excluded, threshold,
           count(*) FILTER (label = 1 AND flagged = 1) AS tp,
           count(*) FILTER (label = 0 AND flagged = 1) AS fp,
           count(*) FILTER (label = 1 AND flagged = 0) AS fn,
           count(*) FILTER (label = 0 AND flagged = 0) AS tn
    FROM flags GROUP BY ALL
)
SELECT * FROM counts
