-- uses: canceled_orders
SELECT
    order_number,
    subtotal_amount,
    count(id) AS line_count,
    coalesce(sum(price * quantity), 0) AS line_total,
    subtotal_amount - line_total AS difference,
    CASE
        WHEN line_count = 0 THEN 'no_lines'
        WHEN subtotal_amount IS NULL THEN 'no_subtotal'
        WHEN bool_or(price IS NULL OR quantity IS NULL) THEN 'incomplete_line'
        WHEN difference <> 0 THEN 'mismatch'
    END AS finding
FROM canceled_orders
LEFT JOIN (SELECT DISTINCT * FROM order_lines WHERE id IS NOT NULL) USING (order_number)
GROUP BY order_number, subtotal_amount
HAVING finding IS NOT NULL
