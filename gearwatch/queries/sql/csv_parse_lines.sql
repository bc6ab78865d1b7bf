WITH typed AS (
    SELECT file_id, line_no, turbine_id, malformed,
           max(try_cast(text AS TIMESTAMP)) FILTER (
               name = 'timestamp' AND text NOT LIKE '0000%' AND regexp_full_match(
                   text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?')
           ) AS ts,
           max(number) FILTER (name = 'gearbox_oil_temp') AS gearbox_oil_temp,
           max(number) FILTER (name = 'gearbox_bearing_temp') AS gearbox_bearing_temp,
           max(number) FILTER (name = 'vibration_x') AS vibration_x,
           max(number) FILTER (name = 'vibration_y') AS vibration_y,
           max(number) FILTER (name = 'vibration_z') AS vibration_z,
           max(number) FILTER (name = 'oil_pressure') AS oil_pressure,
           max(number) FILTER (name = 'particle_count') AS particle_count,
           (max(number) FILTER (name = 'is_anomaly' AND number IN (0, 1)))::INT AS is_anomaly
    FROM export_cells
    GROUP BY ALL
)
SELECT file_id, line_no, turbine_id,
       CASE WHEN malformed THEN 'malformed' WHEN ts IS NULL THEN 'bad_timestamp' ELSE 'ok' END AS status,
       * EXCLUDE (file_id, line_no, turbine_id, malformed)
FROM typed
