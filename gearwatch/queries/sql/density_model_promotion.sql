-- read samples_with_labeled_feed as samples
-- read version_model_rows as model_rows
-- read version_thresholds as density_thresholds
WITH judged AS (
    SELECT s.turbine_id, model.version AS version, threshold,
           count(*) FILTER (r.is_anomaly = 1 AND s.is_anomaly = 1) AS tp,
           count(*) FILTER (r.is_anomaly = 0 AND s.is_anomaly = 1) AS fp,
           count(*) FILTER (r.is_anomaly = 1 AND s.is_anomaly = 0) AS fn,
           count(*) FILTER (r.is_anomaly = 0 AND s.is_anomaly = 0) AS tn
    FROM flagged_scores s LEFT JOIN samples r
        ON (r.turbine_id, r.ts) = (s.turbine_id, s.ts) AND split = 'new' AND feed = 'labeled'
    GROUP BY ALL
), rated AS (SELECT *, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1 FROM judged)
SELECT turbine_id, version, [20, 25][version] AS n_neighbors,
       [0.01, 0.02][version]::DOUBLE AS contamination, threshold, tp, fp, fn, tn, f1,
       row_number() OVER (PARTITION BY turbine_id ORDER BY f1 DESC, version) = 1 AS is_active
FROM rated
