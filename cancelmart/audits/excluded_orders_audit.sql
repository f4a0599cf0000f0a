-- uses: canceled_orders
SELECT
    order_number,
    customer_id,
    order_currency,
    total_amount,
    CASE
        WHEN NOT EXISTS (FROM sellers WHERE id = customer_id) THEN 'unknown_seller'
        WHEN NOT EXISTS (FROM sellers WHERE id = customer_id AND is_test_account IS NOT NULL)
            THEN 'unflagged_account'
        WHEN NOT EXISTS (FROM sellers WHERE id = customer_id AND is_test_account = 0)
            THEN 'test_account'
        WHEN NOT EXISTS (
            FROM order_lines AS line
            WHERE line.order_number = canceled.order_number AND line.id IS NOT NULL
        ) THEN 'no_lines'
    END AS reason
FROM canceled_orders AS canceled
WHERE reason IS NOT NULL
