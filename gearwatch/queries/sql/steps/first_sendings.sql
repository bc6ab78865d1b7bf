SELECT turbine_id, ts, reading_id, received_at,
       CASE WHEN isfinite(COLUMNS('^(gearbox_.*_temp|vibration_[xyz]|oil_pressure|particle_count)$'))
            THEN COLUMNS('^(gearbox_.*_temp|vibration_[xyz]|oil_pressure|particle_count)$') END AS '\1'
FROM deliveries
QUALIFY row_number() OVER (PARTITION BY turbine_id, ts ORDER BY reading_id) = 1
