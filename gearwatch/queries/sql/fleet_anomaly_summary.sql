WITH fleet AS (SELECT turbine_id FROM turbines UNION SELECT turbine_id FROM readings),
counts AS (
    SELECT turbine_id, site_id, count(ts) AS total_rows, count(*) FILTER (is_anomaly = 1) AS anomalies
    FROM fleet LEFT JOIN turbines USING (turbine_id) LEFT JOIN density_train USING (turbine_id)
    GROUP BY ALL
)
SELECT *, anomalies / greatest(total_rows, 1) AS anomaly_rate,
       if(site_id IS NULL, NULL, sum(anomalies) OVER site / greatest(sum(total_rows) OVER site, 1))
           AS site_anomaly_rate
FROM counts
WINDOW site AS (PARTITION BY site_id)
