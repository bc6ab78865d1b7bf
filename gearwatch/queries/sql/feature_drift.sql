WITH seen AS (
    SELECT model, place, min(z) AS low, max(z) AS high
    FROM standardized_values WHERE split = 'train' GROUP BY ALL
)
SELECT turbine_id, split, (SELECT feature_columns FROM density_feature_names)[place] AS feature,
       count(*) AS row_count, avg(z) AS mean_z, stddev_pop(z) AS std_z,
       avg((z < low - 1e-9 OR z > high + 1e-9)::INT) AS outside_rate
FROM standardized_values JOIN seen USING (model, place)
WHERE split != 'train'
GROUP BY turbine_id, split, place
