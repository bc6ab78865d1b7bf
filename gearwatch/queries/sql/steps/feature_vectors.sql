SELECT feed, turbine_id, ts, pos,
       CASE WHEN feed != 'main' THEN 'new'
            WHEN pos < floor(count(*) OVER series * 0.7::DOUBLE) THEN 'train'
            WHEN pos < floor(count(*) OVER series * 0.85::DOUBLE) THEN 'val'
            ELSE 'test' END AS split,
       list_value(*COLUMNS('^(gearbox|vibration|oil|particle)_'))::DOUBLE[] AS features
FROM rolling_features
WINDOW series AS (PARTITION BY feed, turbine_id)
