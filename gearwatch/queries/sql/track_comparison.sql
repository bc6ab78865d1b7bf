WITH flags AS (
    SELECT turbine_id, coalesce(gearbox_model, 'unknown') AS gearbox_model, is_anomaly,
           unnest(['density', 'reconstruction', 'either', 'both']) AS detector,
           unnest([density_flag, reconstruction_flag, either_flag, both_flag]) AS flagged
    FROM paired_flags LEFT JOIN turbines USING (turbine_id)
), counts AS (
    SELECT gearbox_model, detector, count(DISTINCT turbine_id) AS turbine_count,
           count(*) FILTER (is_anomaly = 1 AND flagged = 1) AS tp,
           count(*) FILTER (is_anomaly = 0 AND flagged = 1) AS fp,
           count(*) FILTER (is_anomaly = 1 AND flagged = 0) AS fn,
           count(*) FILTER (is_anomaly = 0 AND flagged = 0) AS tn
    FROM flags GROUP BY ALL
)
SELECT *,
       tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       fp / greatest(fp + tn, 1) AS fpr
FROM counts
