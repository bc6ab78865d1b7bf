-- read in_order_arrivals as samples
SELECT * FROM density_preprocess
