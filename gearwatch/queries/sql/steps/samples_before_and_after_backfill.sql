WITH versions AS (
    SELECT false AS fetched, * REPLACE ('r' || reading_id AS reading_id) FROM first_sendings
    UNION ALL BY NAME
    SELECT true AS fetched, * EXCLUDE (feed) REPLACE ('b' || reading_id AS reading_id)
    FROM last_sendings WHERE feed = 'backfill'
)
SELECT 'before' AS feed, * FROM versions WHERE NOT fetched
UNION ALL
SELECT 'after', * FROM versions
QUALIFY row_number() OVER (PARTITION BY turbine_id, ts ORDER BY fetched DESC) = 1
