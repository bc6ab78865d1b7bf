SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY ts) - 1 AS pos FROM labeled_samples
