WITH complete AS (
    SELECT * FROM samples
    WHERE ts IS NOT NULL
      AND isfinite(COLUMNS('^(gearbox_.*_temp|vibration_[xyz]|oil_pressure|particle_count)$'))
)
SELECT feed, turbine_id, ts, row_number() OVER frame - 60 AS pos,
       COLUMNS('^(gearbox_.*_temp|vibration_[xyz]|oil_pressure|particle_count)$'),
       round(avg(COLUMNS('^(gearbox_.*_temp|vibration_[xyz]|oil_pressure|particle_count)$'))
             OVER frame, 12) AS '\1_roll_mean',
       round(stddev_samp(COLUMNS('^(gearbox_.*_temp|vibration_[xyz]|oil_pressure|particle_count)$'))
             OVER frame, 12) AS '\1_roll_std',
       list(reading_id) OVER frame AS frame_rows
FROM complete
WINDOW frame AS (PARTITION BY feed, turbine_id ORDER BY ts ROWS 59 PRECEDING)
QUALIFY pos >= 0
