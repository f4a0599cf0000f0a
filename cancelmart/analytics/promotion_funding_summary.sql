-- uses: real_canceled_orders
WITH discounts AS (
    SELECT
        order_number,
        max(manufacturer_shipping_discount_amount) AS manufacturer_shipping,
        max(retailer_shipping_discount_amount) AS retailer_shipping
    FROM order_checkouts
    GROUP BY order_number
    UNION ALL BY NAME
    SELECT
        order_number,
        max(manufacturer_item_discount_amount) AS manufacturer_item,
        max(retailer_item_discount_amount) AS retailer_item
    FROM line_discounts
    JOIN order_lines USING (order_number, id, product_id_stripped)
    GROUP BY order_number, id, product_id_stripped
)
SELECT
    date_trunc('month', updated_ts)::DATE AS cancel_month,
    order_currency,
    count(DISTINCT order_number) AS order_count,
    count(DISTINCT order_number) FILTER (
        greatest(manufacturer_shipping, retailer_shipping, manufacturer_item, retailer_item) > 0
    ) AS promoted_orders,
    coalesce(sum(COLUMNS('^(manufacturer|retailer)_')), 0)
FROM real_canceled_orders
LEFT JOIN discounts USING (order_number)
GROUP BY ALL
