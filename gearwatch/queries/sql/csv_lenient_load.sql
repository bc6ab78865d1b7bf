SELECT turbine_id, ts, * EXCLUDE (turbine_id, ts, status)
FROM csv_parse_lines
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY turbine_id, ts ORDER BY file_id DESC, line_no DESC) = 1
