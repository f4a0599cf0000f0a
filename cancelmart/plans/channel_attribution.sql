-- uses: order_matches
SELECT DISTINCT
    order_number,
    credited.hash AS sales_channel_identifier,
    credited.product AS sales_channel_type,
    credited.customer_id AS sales_channel_owner_identifier,
    credited_owner_name AS sales_channel_owner_label
FROM order_matches
WHERE run_number = 3
