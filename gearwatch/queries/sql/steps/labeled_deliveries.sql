SELECT * FROM labeled_readings
