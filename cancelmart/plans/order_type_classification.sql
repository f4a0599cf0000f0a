-- uses: order_matches
SELECT DISTINCT order_number, order_type
FROM order_matches
WHERE run_number = 3
