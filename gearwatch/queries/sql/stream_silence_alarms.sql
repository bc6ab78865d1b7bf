WITH arrivals AS (
    SELECT turbine_id, received_at AS last_seen_at,
           lead(received_at) OVER (PARTITION BY turbine_id ORDER BY received_at) AS cleared_at,
           max(received_at) OVER () AS clock
    FROM readings GROUP BY turbine_id, received_at
)
SELECT turbine_id, last_seen_at, last_seen_at + INTERVAL 1800 SECONDS AS raised_at, cleared_at,
       (epoch_us(coalesce(cleared_at, clock)) - epoch_us(last_seen_at)) / 1e6 AS silent_seconds,
       cleared_at IS NULL AS is_open
FROM arrivals
WHERE coalesce(cleared_at, clock) > raised_at
