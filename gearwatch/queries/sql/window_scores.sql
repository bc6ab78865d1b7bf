WITH errors AS (
    SELECT * EXCLUDE (feature, error), avg(error) AS error
    FROM feature_variances WHERE feature != 'particle_count_delta' GROUP BY ALL
)
SELECT *, quantile_cont(if(is_training, error, NULL), 0.999) OVER (PARTITION BY turbine_id) AS threshold,
       (error > threshold + 1e-9)::INT AS flagged
FROM errors
