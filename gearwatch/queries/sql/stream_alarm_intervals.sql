WITH marked AS (
    SELECT *, sum(1 - flagged) OVER series AS run, lead(mid_ts) OVER series AS next_ts
    FROM stream_window_scores
    WINDOW series AS (PARTITION BY turbine_id ORDER BY window_no)
)
SELECT turbine_id, min(window_no) AS first_window, min(mid_ts) AS start_ts,
       max(coalesce(next_ts, mid_ts)) AS end_ts, count(*) AS window_count, max(error) AS peak_error,
       bool_or(next_ts IS NULL) AS is_open
FROM marked
WHERE flagged = 1
GROUP BY turbine_id, run
