-- read labeled_deliveries as deliveries
WITH held AS (
    SELECT turbine_id, ts,
           last_value(if(isfinite(COLUMNS('^(gearbox|vibration|oil)_.*')),
                         COLUMNS('^(gearbox|vibration|oil)_.*'), NULL) IGNORE NULLS)
               OVER (PARTITION BY turbine_id ORDER BY ts) AS '\0'
    FROM in_order_arrivals
), derived AS (
    SELECT *, row_number() OVER series - 1 AS pos,
           gearbox_bearing_temp - gearbox_oil_temp AS temp_diff,
           sqrt((vibration_x ** 2 + vibration_y ** 2 + vibration_z ** 2) / 3) AS vibration_rms,
           sqrt(vibration_x ** 2 + vibration_y ** 2 + vibration_z ** 2) AS vibration_mag,
           coalesce(oil_pressure - lag(oil_pressure) OVER series, 0) AS oil_pressure_delta,
           sin(2 * pi() * (hour(ts) + minute(ts) / 60) / 24) AS hour_sin,
           cos(2 * pi() * (hour(ts) + minute(ts) / 60) / 24) AS hour_cos,
           sin(2 * pi() * (month(ts) - 1) / 12) AS month_sin,
           cos(2 * pi() * (month(ts) - 1) / 12) AS month_cos
    FROM held
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW series AS (PARTITION BY turbine_id ORDER BY ts)
), divisors AS (
    SELECT turbine_id, feature, if(stddev_pop(value) < 1e-9, 1, stddev_pop(value)) AS divisor
    FROM (SELECT * FROM reconstruction_preprocess JOIN normal_prefixes USING (turbine_id))
    UNPIVOT (value FOR feature IN (COLUMNS('temp|vibration|pressure|sin|cos')))
    WHERE pos < train_rows
    GROUP BY ALL
), cells AS (
    SELECT *, pos // 5 - unnest(range(10)) AS window_no
    FROM derived UNPIVOT (value FOR feature IN (COLUMNS('temp|vibration|pressure|sin|cos')))
), variances AS (
    SELECT turbine_id, window_no, feature, list(ts ORDER BY ts)[26] AS mid_ts, max(ts) AS end_ts,
           var_pop(value / divisor) AS variance
    FROM cells JOIN divisors USING (turbine_id, feature)
    GROUP BY turbine_id, window_no, feature
    HAVING count(*) = 50
)
SELECT turbine_id, window_no, mid_ts, end_ts, avg(variance) AS error, threshold,
       (error > threshold + 1e-9)::INT AS flagged
FROM variances JOIN (SELECT DISTINCT turbine_id, threshold FROM window_scores) USING (turbine_id)
GROUP BY turbine_id, window_no, mid_ts, end_ts, threshold
