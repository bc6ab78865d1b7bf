WITH cells AS (
    SELECT turbine_id, ts, pos, is_anomaly, channel, value,
           if(value IS NULL, NULL, {'pos': pos, 'value': value}) AS known
    FROM labeled_series
    UNPIVOT INCLUDE NULLS (
        value FOR channel IN (COLUMNS('^(gearbox_.*_temp|vibration_[xyz]|oil_pressure|particle_count)$'))
    )
), bracketed AS (
    SELECT *, max(known) OVER (PARTITION BY turbine_id, channel ORDER BY pos) AS a,
           min(known) OVER (PARTITION BY turbine_id, channel ORDER BY pos DESC) AS b
    FROM cells
), filled AS (
    SELECT *, coalesce(value, a.value + (b.value - a.value) * (pos - a.pos) / (b.pos - a.pos),
                       a.value, b.value) AS given
    FROM bracketed
)
SELECT turbine_id, ts, pos,
       max(given) FILTER (channel = 'gearbox_oil_temp') AS gearbox_oil_temp,
       max(given) FILTER (channel = 'gearbox_bearing_temp') AS gearbox_bearing_temp,
       max(given) FILTER (channel = 'vibration_x') AS vibration_x,
       max(given) FILTER (channel = 'vibration_y') AS vibration_y,
       max(given) FILTER (channel = 'vibration_z') AS vibration_z,
       max(given) FILTER (channel = 'oil_pressure') AS oil_pressure,
       max(given) FILTER (channel = 'particle_count') AS particle_count,
       is_anomaly, (count(given) - count(value))::INT AS filled_count
FROM filled
GROUP BY ALL
