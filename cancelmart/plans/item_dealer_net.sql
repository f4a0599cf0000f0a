-- uses: item_matches
SELECT DISTINCT order_number, line.id AS item_identifier, dealer_net AS item_est_dealer_net
FROM item_matches
WHERE run_number = 3
