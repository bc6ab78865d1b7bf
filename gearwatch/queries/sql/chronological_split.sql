SELECT turbine_id, ts, reading_id, row_number() OVER (series ORDER BY ts) - 1 AS pos,
       CASE WHEN pos < floor(count(*) OVER series * 0.7::DOUBLE) THEN 'train'
            WHEN pos < floor(count(*) OVER series * 0.85::DOUBLE) THEN 'val'
            ELSE 'test' END AS split
FROM first_sendings
WHERE COLUMNS(*) IS NOT NULL
WINDOW series AS (PARTITION BY turbine_id)
