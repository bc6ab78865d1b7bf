WITH ranges AS (
    SELECT turbine_id, threshold, max(anomaly_score) - min(anomaly_score) < 1e-9 AS flat,
           min(anomaly_score) - if(flat, 0.5, 0) AS low, max(anomaly_score) + if(flat, 0.5, 0) AS high,
           unnest(range(50))::INT AS bin_no
    FROM density_train GROUP BY turbine_id, threshold
), bins AS (
    SELECT *, low + bin_no * (high - low) / 50 AS bin_start,
           if(bin_no = 49, high, low + (bin_no + 1) * (high - low) / 50) AS bin_end
    FROM ranges
)
SELECT turbine_id, bin_no, bin_start, bin_end,
       count(*) FILTER (
           if(flat, bin_no = 25, anomaly_score >= bin_start AND (anomaly_score < bin_end OR bin_no = 49))
       ) AS row_count,
       threshold
FROM bins JOIN density_train USING (turbine_id, threshold)
GROUP BY ALL
