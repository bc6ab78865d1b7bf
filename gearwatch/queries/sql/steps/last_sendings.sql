-- The last sending of every timed sample, in each of the three feeds.
SELECT feed, turbine_id, ts, reading_id,
       CASE WHEN isfinite(COLUMNS('^(gearbox_.*_temp|vibration_[xyz]|oil_pressure|particle_count)$'))
            THEN COLUMNS('^(gearbox_.*_temp|vibration_[xyz]|oil_pressure|particle_count)$') END AS '\1',
       is_anomaly
FROM (
    SELECT 'live' AS feed, * FROM readings
    UNION ALL BY NAME SELECT 'labeled' AS feed, * FROM labeled_readings
    UNION ALL BY NAME SELECT 'backfill' AS feed, * FROM backfill_readings
)
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, turbine_id, ts ORDER BY reading_id DESC) = 1
