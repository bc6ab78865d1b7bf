SELECT 'main' AS feed, * FROM first_sendings
UNION ALL BY NAME
SELECT 'labeled' AS feed, * FROM labeled_readings
QUALIFY row_number() OVER (PARTITION BY turbine_id, ts ORDER BY reading_id) = 1
