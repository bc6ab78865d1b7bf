-- Metrics per turbine, and of the pooled fleet under a null id. The area is from rank sums.
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM (SELECT * REPLACE (unnest([turbine_id, NULL]) AS turbine_id) FROM scored_levels)
    WINDOW by_score AS (PARTITION BY turbine_id, level ORDER BY round(score, 6))
), counts AS (
    SELECT turbine_id, level, max(threshold) AS threshold,
           count(*) FILTER (truth = 1 AND flagged = 1) AS tp,
           count(*) FILTER (truth = 0 AND flagged = 1) AS fp,
           count(*) FILTER (truth = 1 AND flagged = 0) AS fn,
           count(*) FILTER (truth = 0 AND flagged = 0) AS tn,
           sum(mid_rank * truth) AS rank_sum
    FROM ranked GROUP BY ALL
)
SELECT * EXCLUDE (rank_sum), (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       fp / greatest(fp + tn, 1) AS fpr,
       tn / greatest(fp + tn, 1) AS specificity,
       (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS auc
FROM counts
