WITH strips AS (
    SELECT *, (fpr - lag(fpr) OVER curve) * (tpr + lag(tpr) OVER curve) / 2 AS strip
    FROM curve_counts
    WINDOW curve AS (ORDER BY point_no)
)
SELECT * EXCLUDE (strip), sum(strip) OVER () AS auc FROM strips
