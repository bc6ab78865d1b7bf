WITH points AS (
    SELECT point_no, cutoff, if(point_no = 0, 1, tp / (tp + fp)) AS "precision",
           if(point_no = 0, 0, coalesce(tpr, 1)) AS recall
    FROM curve_counts
), strips AS (
    SELECT *, (recall - lag(recall) OVER curve) * ("precision" + lag("precision") OVER curve) / 2 AS strip
    FROM points
    WINDOW curve AS (ORDER BY point_no)
)
SELECT * EXCLUDE (strip), coalesce(sum(strip) OVER (), 0) AS pr_auc,
       (SELECT avg(is_anomaly) FROM row_scores) AS baseline
FROM strips
