WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY model, ts, turbine_id, feed) AS point,
           count(*) FILTER (split = 'train') OVER (PARTITION BY model) AS train_rows
    FROM model_rows
    QUALIFY train_rows > 1
), entries AS (
    SELECT * EXCLUDE (features), generate_subscripts(features, 1) AS place, unnest(features) AS value
    FROM numbered
), scalers AS (
    SELECT model, place, favg(value) AS mean,
           if(stddev_pop(value) < 1e-9, 0, stddev_pop(value)) AS deviation,
           if(deviation = 0, 1, deviation) AS divisor
    FROM entries WHERE split = 'train' GROUP BY model, place
)
SELECT *, (value - mean) / divisor AS z FROM entries JOIN scalers USING (model, place)
