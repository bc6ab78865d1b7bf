WITH flags AS (
    SELECT turbine_id, label,
           quantile_cont(if(label = 0, error, NULL), 0.99) OVER (PARTITION BY turbine_id) AS adapted,
           (error > adapted + 1e-9)::INT AS flagged
    FROM window_scores
), counts AS (
    SELECT turbine_id, count(*) FILTER (label = 0) AS normal_windows, adapted AS threshold,
           count(*) FILTER (label = 1 AND flagged = 1) AS tp,
           count(*) FILTER (label = 0 AND flagged = 1) AS fp,
           count(*) FILTER (label = 1 AND flagged = 0) AS fn,
           count(*) FILTER (label = 0 AND flagged = 0) AS tn
    FROM flags GROUP BY ALL
)
SELECT *, fp / greatest(fp + tn, 1) AS fpr, tp / greatest(tp + fn, 1) AS recall FROM counts
