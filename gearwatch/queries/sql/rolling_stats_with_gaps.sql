SELECT turbine_id, ts,
       if(count(COLUMNS('^(gearbox_.*_temp|vibration_[xyz]|oil_pressure|particle_count)$')) OVER frame >= 30,
          avg(COLUMNS('^(gearbox_.*_temp|vibration_[xyz]|oil_pressure|particle_count)$')) OVER frame,
          NULL) AS '\1_roll_mean',
       if(count(COLUMNS('^(gearbox_.*_temp|vibration_[xyz]|oil_pressure|particle_count)$')) OVER frame >= 30,
          stddev(COLUMNS('^(gearbox_.*_temp|vibration_[xyz]|oil_pressure|particle_count)$')) OVER frame,
          NULL) AS '\1_roll_std'
FROM first_sendings
WHERE ts IS NOT NULL
WINDOW frame AS (PARTITION BY turbine_id ORDER BY ts ROWS 59 PRECEDING)
