SELECT 'main' AS feed, * FROM first_sendings
UNION ALL BY NAME
SELECT * FROM in_order_arrivals
