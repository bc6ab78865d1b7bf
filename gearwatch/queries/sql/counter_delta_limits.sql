SELECT turbine_id, count(*) FILTER (step < 0) AS negative_deltas, reset_limit,
       count(*) FILTER (step != calm_step) AS reset_count, clip_limit,
       count(*) FILTER (clip_limit > 0 AND abs(calm_step) > clip_limit + 1e-9) AS clipped_count
FROM counter_steps
GROUP BY ALL
