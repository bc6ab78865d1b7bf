WITH splits AS (
    SELECT turbine_id, threshold, count(*) AS n, unnest(['train', 'val', 'test']) AS split,
           floor(n * unnest([0, 0.7, 0.85]::DOUBLE[]))::BIGINT AS start_pos
    FROM density_train GROUP BY turbine_id, threshold
)
SELECT s.turbine_id, s.split, s.start_pos,
       min(ts) FILTER (pos = least(start_pos, n - 1)) AS start_ts,
       count(*) FILTER (r.split = s.split) AS total_rows,
       count(*) FILTER (r.split = s.split AND is_anomaly = 1) AS anomalies,
       anomalies / greatest(total_rows, 1) AS anomaly_rate, s.threshold
FROM splits s JOIN density_train r USING (turbine_id)
GROUP BY s.turbine_id, s.split, s.start_pos, s.threshold
