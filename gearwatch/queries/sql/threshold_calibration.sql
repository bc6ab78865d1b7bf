WITH held_out AS (
    SELECT label, round(error, 6) AS score,
           if(row_number() OVER (series ORDER BY window_no) <= count(*) OVER series // 2,
              'calibration', 'test') AS split
    FROM window_scores
    WHERE NOT is_training
    WINDOW series AS (PARTITION BY turbine_id)
), best AS (
    SELECT score, 2 * sum(label) OVER from_top / (count(*) OVER from_top + sum(label) OVER ()) AS f1
    FROM held_out
    WHERE split = 'calibration'
    WINDOW from_top AS (ORDER BY score DESC)
    ORDER BY f1 DESC, score DESC
    LIMIT 1
), flags AS (
    SELECT *, (score >= cutoff)::INT AS flagged
    FROM (SELECT *, (SELECT score FROM best) AS cutoff FROM held_out)
    WHERE cutoff IS NOT NULL
), counts AS (
    SELECT split, cutoff,
           count(*) FILTER (label = 1 AND flagged = 1) AS tp,
           count(*) FILTER (label = 0 AND flagged = 1) AS fp,
           count(*) FILTER (label = 1 AND flagged = 0) AS fn,
           count(*) FILTER (label = 0 AND flagged = 0) AS tn
    FROM flags GROUP BY ALL
)
SELECT *,
       tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM counts
