WITH times AS (SELECT DISTINCT turbine_id, ts FROM readings WHERE ts IS NOT NULL),
steps AS (
    SELECT turbine_id, lag(ts) OVER (PARTITION BY turbine_id ORDER BY ts) AS gap_start, ts AS gap_end
    FROM times
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       floor(gap_seconds / 600 + 0.5)::BIGINT - 1 AS missed_samples
FROM steps
WHERE gap_seconds >= 900
