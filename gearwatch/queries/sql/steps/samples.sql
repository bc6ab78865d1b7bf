-- What rolling features are computed from. Each feed of a turbine is a series of its own.
SELECT 'main' AS feed, * FROM first_sendings
