WITH sent AS (
    SELECT turbine_id, min(reading_id) AS reading_id, count(DISTINCT reading_id) AS sendings
    FROM readings GROUP BY turbine_id, ts
)
SELECT turbine_id, row_number() OVER (PARTITION BY turbine_id ORDER BY ts NULLS LAST) - 1 AS pos,
       ts, reading_id, sendings,
       gearbox_oil_temp, gearbox_bearing_temp, vibration_x, vibration_y, vibration_z,
       oil_pressure, particle_count
FROM first_sendings JOIN sent USING (turbine_id, reading_id)
