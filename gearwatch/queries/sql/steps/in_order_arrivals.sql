SELECT 'arrivals' AS feed, * FROM deliveries
WHERE ts IS NOT NULL
QUALIFY coalesce(ts > max(ts) OVER (
    PARTITION BY turbine_id ORDER BY received_at, reading_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), true)
