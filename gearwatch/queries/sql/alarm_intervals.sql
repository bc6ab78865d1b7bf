WITH marked AS (
    SELECT *, sum(1 - flagged) OVER series AS run, lead(mid_ts, 1, mid_ts) OVER series AS next_ts
    FROM window_scores
    WINDOW series AS (PARTITION BY turbine_id ORDER BY window_no)
    QUALIFY flagged = 1
), leaders AS (
    SELECT turbine_id, run, feature AS top_feature
    FROM marked JOIN feature_variances f USING (turbine_id, window_no)
    WHERE feature != 'particle_count_delta'
    GROUP BY turbine_id, run, feature
    QUALIFY 1 = row_number()
        OVER (PARTITION BY turbine_id, run ORDER BY round(avg(f.error), 9) DESC, feature)
)
SELECT turbine_id, row_number() OVER (PARTITION BY turbine_id ORDER BY run) AS alarm_no,
       min(mid_ts) AS start_ts, max(next_ts) AS end_ts, count(*) AS window_count,
       max(error) AS peak_error, top_feature, max(label) = 1 AS is_confirmed
FROM marked JOIN leaders USING (turbine_id, run)
GROUP BY turbine_id, run, top_feature
