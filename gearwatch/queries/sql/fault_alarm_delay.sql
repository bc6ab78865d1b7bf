WITH marked AS (
    SELECT *, sum(1 - is_anomaly) OVER (PARTITION BY turbine_id ORDER BY pos) AS run FROM row_scores
), faults AS (
    SELECT turbine_id, row_number() OVER (PARTITION BY turbine_id ORDER BY run) AS fault_no,
           min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS row_count,
           min(pos) AS first_pos, max(pos) AS last_pos
    FROM marked WHERE is_anomaly = 1 GROUP BY turbine_id, run
)
SELECT f.* EXCLUDE (first_pos, last_pos), count(window_no) AS flagged_windows,
       min(w.end_ts) AS alarm_ts, min(epoch_us(w.end_ts) - epoch_us(start_ts)) / 1e6 AS delay_seconds
FROM faults f
LEFT JOIN window_scores w ON w.turbine_id = f.turbine_id AND flagged = 1
     AND window_no * 5 <= last_pos AND window_no * 5 + 49 >= first_pos
GROUP BY ALL
