WITH grid AS (
    SELECT turbine_id, unnest([0.99, 0.999, 0.9999, 0.99999]::DOUBLE[]) AS quantile,
           unnest(quantile_cont(error, [0.99, 0.999, 0.9999, 0.99999])) AS threshold
    FROM window_scores WHERE is_training GROUP BY turbine_id
), flags AS (
    SELECT grid.*, level, truth, (score > grid.threshold + 1e-9)::INT AS flagged
    FROM scored_levels JOIN grid USING (turbine_id)
), counts AS (
    SELECT turbine_id, quantile, level, threshold,
           count(*) FILTER (truth = 1 AND flagged = 1) AS tp,
           count(*) FILTER (truth = 0 AND flagged = 1) AS fp,
           count(*) FILTER (truth = 1 AND flagged = 0) AS fn,
           count(*) FILTER (truth = 0 AND flagged = 0) AS tn
    FROM flags GROUP BY ALL
)
SELECT *,
       tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       fp / greatest(fp + tn, 1) AS fpr
FROM counts
