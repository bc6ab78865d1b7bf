SELECT {'turbine_id': turbine_id, 'week_start': date_trunc('week', ts)::DATE + 7 * age} AS model,
       * REPLACE (if(age = 0, 'test', 'train') AS split), 20 AS n_neighbors, false AS manhattan
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS age FROM feature_vectors)
QUALIFY min(age) OVER (PARTITION BY model) = 0
