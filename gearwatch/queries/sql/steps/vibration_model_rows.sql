WITH rolled AS (
    SELECT turbine_id, ts, row_number() OVER frame - 36 AS pos, COLUMNS('^vibration'),
           round(avg(COLUMNS('^vibration.*')) OVER frame, 13) AS '\0_mean',
           round(stddev_samp(COLUMNS('^vibration.*')) OVER frame, 13) AS '\0_std'
    FROM first_sendings
    WHERE COLUMNS('^(ts|vibration)') IS NOT NULL
    WINDOW frame AS (PARTITION BY turbine_id ORDER BY ts ROWS 35 PRECEDING)
    QUALIFY pos >= 0
)
SELECT turbine_id AS model, 'main' AS feed, turbine_id, ts, pos,
       CASE WHEN pos < floor(count(*) OVER series * 0.7::DOUBLE) THEN 'train'
            WHEN pos < floor(count(*) OVER series * 0.85::DOUBLE) THEN 'val'
            ELSE 'test' END AS split,
       list_value(*COLUMNS('^vibration')) AS features, 25 AS n_neighbors, true AS manhattan
FROM rolled
WINDOW series AS (PARTITION BY turbine_id)
