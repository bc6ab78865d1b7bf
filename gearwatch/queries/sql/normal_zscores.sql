WITH cells AS (
    SELECT *, if(is_anomaly = 0, value, NULL) AS normal
    FROM labeled_samples
    UNPIVOT INCLUDE NULLS (
        value FOR channel IN (COLUMNS('^(gearbox_.*_temp|vibration_[xyz]|oil_pressure|particle_count)$'))
    )
), scores AS (
    SELECT *, stddev_pop(normal) OVER sensor AS deviation,
           ((value - avg(normal) OVER sensor) / if(deviation < 1e-9, 1, deviation))::FLOAT AS z
    FROM cells
    WINDOW sensor AS (PARTITION BY turbine_id, channel)
    QUALIFY min(is_anomaly) OVER sensor = 0
)
SELECT turbine_id, ts, is_anomaly,
       max(z) FILTER (channel = 'gearbox_oil_temp') AS gearbox_oil_temp_z,
       max(z) FILTER (channel = 'gearbox_bearing_temp') AS gearbox_bearing_temp_z,
       max(z) FILTER (channel = 'vibration_x') AS vibration_x_z,
       max(z) FILTER (channel = 'vibration_y') AS vibration_y_z,
       max(z) FILTER (channel = 'vibration_z') AS vibration_z_z,
       max(z) FILTER (channel = 'oil_pressure') AS oil_pressure_z,
       max(z) FILTER (channel = 'particle_count') AS particle_count_z
FROM scores
GROUP BY ALL
