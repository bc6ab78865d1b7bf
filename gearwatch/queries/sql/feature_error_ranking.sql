SELECT turbine_id, feature, avg(error) AS mean_error,
       row_number() OVER (PARTITION BY turbine_id ORDER BY round(avg(error), 9) DESC, feature)::INT
           AS error_rank
FROM feature_variances
GROUP BY turbine_id, feature
