WITH kept AS (
    SELECT * FROM csv_parse_lines
    WHERE file_id NOT IN (SELECT file_id FROM csv_parse_lines WHERE status = 'malformed')
    QUALIFY row_number() OVER (PARTITION BY turbine_id, ts ORDER BY file_id, line_no) = 1
)
SELECT turbine_id, row_number() OVER (PARTITION BY turbine_id ORDER BY ts NULLS LAST) - 1 AS pos,
       ts, file_id, line_no,
       gearbox_oil_temp, gearbox_bearing_temp, vibration_x, vibration_y, vibration_z,
       oil_pressure, particle_count
FROM kept
