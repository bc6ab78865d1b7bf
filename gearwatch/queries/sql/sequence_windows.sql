WITH steps AS (
    SELECT turbine_id, window_no, start_ts, mid_ts, end_ts, label, is_training, pos,
           list(z::FLOAT ORDER BY list_position(
               ['gearbox_oil_temp', 'gearbox_bearing_temp', 'vibration_x', 'vibration_y',
                'vibration_z', 'oil_pressure', 'temp_diff', 'vibration_rms', 'vibration_mag',
                'oil_pressure_delta', 'particle_count_delta', 'hour_sin', 'hour_cos', 'month_sin',
                'month_cos'], feature)) AS step
    FROM window_values
    GROUP BY ALL
)
SELECT * EXCLUDE (pos, step), list(step ORDER BY pos) AS z_values FROM steps GROUP BY ALL
