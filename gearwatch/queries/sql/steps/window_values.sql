-- A row per window, row in it and feature, with the standardized value.
WITH cells AS (
    SELECT turbine_id, pos, train_rows, feature, value, if(pos < train_rows, value, NULL) AS seen
    FROM (SELECT * FROM reconstruction_preprocess JOIN normal_prefixes USING (turbine_id))
    UNPIVOT (value FOR feature IN (COLUMNS('temp|vibration|pressure|delta|sin|cos')))
    WHERE train_rows >= 50
), scaled AS (
    SELECT *, stddev_pop(seen) OVER sensor AS deviation,
           (value - favg(seen) OVER sensor) / if(deviation < 1e-9, 1, deviation) AS z
    FROM cells
    WINDOW sensor AS (PARTITION BY turbine_id, feature)
)
SELECT w.*, window_no * 5 + 50 <= train_rows AS is_training, pos, feature, z
FROM (SELECT *, pos // 5 - unnest(range(10)) AS window_no FROM scaled)
JOIN labeled_windows w USING (turbine_id, window_no)
