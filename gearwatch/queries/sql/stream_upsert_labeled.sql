WITH disputes AS (
    SELECT turbine_id, ts, count(DISTINCT is_anomaly) > 1 AS label_changed
    FROM labeled_readings GROUP BY ALL
)
SELECT * EXCLUDE (feed) FROM labeled_samples JOIN disputes USING (turbine_id, ts)
