SELECT 'main' AS feed, line_no AS reading_id, * EXCLUDE (pos) FROM csv_strict_load
