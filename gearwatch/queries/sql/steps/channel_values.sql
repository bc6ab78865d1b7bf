-- The first sendings, with a row per channel.
SELECT turbine_id, ts, channel, value
FROM first_sendings
UNPIVOT INCLUDE NULLS (
    value FOR channel IN (COLUMNS('^(gearbox_.*_temp|vibration_[xyz]|oil_pressure|particle_count)$'))
)
