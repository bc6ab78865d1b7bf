SELECT *, list_count([*COLUMNS('^(gearbox|vibration|oil|particle)_')]) = 7 AS is_complete
FROM first_sendings
WHERE ts IS NOT NULL
