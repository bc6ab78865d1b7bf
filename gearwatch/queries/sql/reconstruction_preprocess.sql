SELECT turbine_id, ts, pos,
       gearbox_oil_temp, gearbox_bearing_temp, vibration_x, vibration_y, vibration_z,
       oil_pressure, particle_count, is_anomaly,
       gearbox_bearing_temp - gearbox_oil_temp AS temp_diff,
       sqrt((vibration_x ** 2 + vibration_y ** 2 + vibration_z ** 2) / 3) AS vibration_rms,
       sqrt(vibration_x ** 2 + vibration_y ** 2 + vibration_z ** 2) AS vibration_mag,
       oil_pressure_delta,
       if(clip_limit > 0, sign(calm_step) * least(abs(calm_step), clip_limit), calm_step)
           AS particle_count_delta,
       sin(2 * pi() * (hour(ts) + minute(ts) / 60) / 24) AS hour_sin,
       cos(2 * pi() * (hour(ts) + minute(ts) / 60) / 24) AS hour_cos,
       sin(2 * pi() * (month(ts) - 1) / 12) AS month_sin,
       cos(2 * pi() * (month(ts) - 1) / 12) AS month_cos
FROM counter_steps
WHERE COLUMNS('^(gearbox_.*_temp|vibration_[xyz]|oil_pressure|particle_count)$') IS NOT NULL
