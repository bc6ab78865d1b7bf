WITH steps AS (
    SELECT *, coalesce(particle_count - lag(particle_count) OVER series, 0) AS step,
           coalesce(oil_pressure - lag(oil_pressure) OVER series, 0) AS oil_pressure_delta
    FROM gap_fill
    WHERE particle_count IS NOT NULL
    WINDOW series AS (PARTITION BY turbine_id ORDER BY pos)
), without_resets AS (
    SELECT *, quantile_cont(if(step < 0, step, NULL), 0.01) OVER (PARTITION BY turbine_id) AS reset_limit,
           if(step < reset_limit - 1e-9, 0, step) AS calm_step
    FROM steps
)
SELECT *, quantile_cont(abs(calm_step), 0.99) OVER (PARTITION BY turbine_id) AS clip_limit
FROM without_resets
