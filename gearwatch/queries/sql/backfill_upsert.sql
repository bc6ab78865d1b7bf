SELECT * EXCLUDE (feed, is_anomaly),
       CASE WHEN feed = 'live' THEN 'kept'
            WHEN count(*) OVER versions = 2 THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM last_sendings
WHERE feed != 'labeled'
WINDOW versions AS (PARTITION BY turbine_id, ts)
QUALIFY row_number() OVER (versions ORDER BY feed = 'live') = 1
