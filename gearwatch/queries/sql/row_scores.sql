WITH last_windows AS (SELECT turbine_id, max(window_no) AS last_no FROM window_scores GROUP BY ALL),
covered AS (
    SELECT turbine_id, ts, pos, is_anomaly,
           least(pos, last_no * 5 + 49) // 5 - unnest(range(10)) AS window_no
    FROM labeled_series JOIN last_windows USING (turbine_id)
)
SELECT turbine_id, ts, pos, is_anomaly, max(error) AS max_score, avg(error) AS mean_score, threshold,
       max(flagged) AS flagged
FROM covered JOIN window_scores USING (turbine_id, window_no)
GROUP BY ALL
