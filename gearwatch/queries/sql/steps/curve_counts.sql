WITH cutoffs AS (
    SELECT round(max_score, 6) AS cutoff, sum(is_anomaly) AS hits, sum(1 - is_anomaly) AS misses
    FROM row_scores GROUP BY ALL
    UNION ALL SELECT NULL, 0, 0
)
SELECT row_number() OVER from_top - 1 AS point_no, cutoff,
       (sum(hits) OVER from_top)::BIGINT AS tp, (sum(misses) OVER from_top)::BIGINT AS fp,
       tp / nullif(sum(hits) OVER (), 0) AS tpr, fp / nullif(sum(misses) OVER (), 0) AS fpr
FROM cutoffs
WINDOW from_top AS (ORDER BY cutoff DESC NULLS FIRST)
