-- The distinct identified lines of real sellers' canceled orders.
-- uses: real_canceled_orders
SELECT DISTINCT line.*, customer_id, order_currency, product_hash
FROM order_lines AS line
JOIN real_canceled_orders USING (order_number)
WHERE line.id IS NOT NULL
