WITH pooled AS (
    SELECT level, accuracy, "precision", recall, f1, auc, fpr, recall AS tpr, specificity,
           (SELECT avg(threshold) FROM window_scores WHERE window_no = 0) AS threshold
    FROM level_metrics WHERE turbine_id IS NULL
)
SELECT metric, max(value) FILTER (level = 'window') AS window_value,
       max(value) FILTER (level = 'row') AS row_value
FROM pooled UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (level))))
GROUP BY metric
