WITH deliveries_once AS (
    SELECT DISTINCT reading_id, turbine_id, ts, received_at,
           isfinite(gearbox_oil_temp + gearbox_bearing_temp + vibration_x + vibration_y
                    + vibration_z + oil_pressure + particle_count) AS is_complete
    FROM readings WHERE ts IS NOT NULL
)
SELECT turbine_id, date_trunc('hour', ts) AS hour_start, count(*) AS deliveries,
       count(DISTINCT ts) AS sample_count, count(*) FILTER (is_complete IS NOT TRUE) AS incomplete_rows,
       count(*) FILTER (received_at > ts + INTERVAL 600 SECONDS) AS late_rows
FROM deliveries_once
GROUP BY ALL
