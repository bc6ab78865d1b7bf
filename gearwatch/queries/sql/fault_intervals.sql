WITH marked AS (
    SELECT *, sum(1 - label) OVER series AS run, lead(mid_ts) OVER series AS next_ts
    FROM labeled_windows
    WINDOW series AS (PARTITION BY turbine_id ORDER BY window_no)
)
SELECT turbine_id, row_number() OVER (PARTITION BY turbine_id ORDER BY run) AS interval_no,
       min(mid_ts) AS start_ts, max(coalesce(next_ts, mid_ts)) AS end_ts, count(*) AS window_count,
       bool_or(next_ts IS NULL) AS is_open
FROM marked
WHERE label = 1
GROUP BY turbine_id, run
