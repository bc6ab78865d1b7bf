SELECT * EXCLUDE (reading_id, received_at) FROM first_sendings WHERE ts IS NOT NULL
