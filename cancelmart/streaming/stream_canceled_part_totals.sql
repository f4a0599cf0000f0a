-- uses: feed_records
SELECT
    brand,
    product_id_stripped,
    count(DISTINCT order_number) AS order_count,
    count(*) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS units
FROM (SELECT DISTINCT * FROM order_lines WHERE id IS NOT NULL)
WHERE order_number IN (
    SELECT order_number
    FROM feed_records
    JOIN sellers ON sellers.id = customer_id
    WHERE cancels AND is_test_account = 0
)
GROUP BY ALL
