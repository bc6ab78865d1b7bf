-- Two models per turbine. The one after the backfill keeps the scaler and period of the one before.
WITH counted AS (
    SELECT *, feed = 'before' AND pos < floor(count(*) OVER series * 0.7::DOUBLE) AS was_training
    FROM rolling_features
    WINDOW series AS (PARTITION BY feed, turbine_id)
), dated AS (
    SELECT {'turbine_id': turbine_id, 'feed': feed} AS model, turbine_id, ts, pos, was_training,
           if(ts <= max(ts) FILTER (was_training) OVER turbine, 'train', 'test') AS split,
           list_value(*COLUMNS('^(gearbox|vibration|oil|particle)_'))::DOUBLE[] AS features
    FROM counted
    WINDOW turbine AS (PARTITION BY turbine_id)
    QUALIFY count(*) FILTER (was_training) OVER turbine > 1
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY model, ts) AS point, 20 AS n_neighbors, false AS manhattan,
           count(*) FILTER (split = 'train') OVER (PARTITION BY model) AS train_rows
    FROM dated
    QUALIFY train_rows > 1
), scalers AS (
    SELECT turbine_id, place, favg(value) AS mean,
           if(stddev_pop(value) < 1e-9, 1, stddev_pop(value)) AS divisor
    FROM (SELECT *, generate_subscripts(features, 1) AS place, unnest(features) AS value FROM dated)
    WHERE was_training
    GROUP BY ALL
)
SELECT * EXCLUDE (features), (value - mean) / divisor AS z
FROM (SELECT *, generate_subscripts(features, 1) AS place, unnest(features) AS value FROM numbered)
JOIN scalers USING (turbine_id, place)
