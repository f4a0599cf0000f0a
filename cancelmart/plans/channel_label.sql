-- uses: order_matches
SELECT DISTINCT order_number, channel_label AS sales_channel_label
FROM order_matches
WHERE run_number = 3
