SELECT * FROM level_metrics WHERE turbine_id IS NOT NULL
