-- uses: order_matches
SELECT DISTINCT order_number, channel_tier
FROM order_matches
WHERE run_number = 3
