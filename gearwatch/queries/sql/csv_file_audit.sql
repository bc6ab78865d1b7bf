WITH counts AS (
    SELECT file_id, count(*) FILTER (status = 'ok') AS ok_lines,
           count(*) FILTER (status = 'bad_timestamp') AS bad_timestamp_lines,
           count(*) FILTER (status = 'malformed') AS malformed_lines,
           sum(if(status = 'ok', 7 - list_count([*COLUMNS('^(gearbox|vibration|oil|particle)_')]), 0))
               ::BIGINT AS missing_values,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM logger_files LEFT JOIN csv_parse_lines USING (file_id)
    GROUP BY file_id
), headers AS (SELECT file_id, fields FROM export_lines WHERE line_no = 1)
SELECT file_id, turbine_id, counts.* EXCLUDE (file_id),
       [name FOR name IN ['timestamp', 'gearbox_oil_temp', 'gearbox_bearing_temp', 'vibration_x',
                          'vibration_y', 'vibration_z', 'oil_pressure', 'particle_count']
        IF NOT list_contains(coalesce(fields, []), name)] AS absent_columns,
       content IS NOT NULL AND file_id > min(file_id) OVER (PARTITION BY turbine_id, content)
           AS is_repeat
FROM logger_files JOIN counts USING (file_id) LEFT JOIN headers USING (file_id)
