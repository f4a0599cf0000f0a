-- uses: canceled_orders
WITH lines AS (
    SELECT DISTINCT * FROM order_lines SEMI JOIN canceled_orders USING (order_number)
    WHERE id IS NOT NULL
),
counted (lookup_name, probes, keyed, matched) AS (
    SELECT 'sellers', count(*), count(customer_id),
        count(*) FILTER (customer_id IN (SELECT id FROM sellers))
    FROM canceled_orders
    UNION ALL
    SELECT 'dealer_accounts', count(*), count(customer_id),
        count(*) FILTER (customer_id IN (SELECT cid FROM dealer_accounts))
    FROM canceled_orders
    UNION ALL
    SELECT 'storefronts', count(*), count(product_hash),
        count(*) FILTER (product_hash IN (SELECT hash FROM storefronts))
    FROM canceled_orders
    UNION ALL
    SELECT 'order_checkouts', count(*), count(order_number),
        count(*) FILTER (order_number IN (SELECT order_number FROM order_checkouts))
    FROM canceled_orders
    UNION ALL
    SELECT 'ship_addresses', count(*), count(shipping_address_id),
        count(*) FILTER (shipping_address_id IN (SELECT id FROM ship_addresses))
    FROM canceled_orders
    UNION ALL
    SELECT 'part_categories', count(*), count(category_code),
        count(*) FILTER (category_code IN (SELECT category_code FROM part_categories))
    FROM lines
    UNION ALL
    SELECT 'oem_brands', count(*), count(brand),
        count(*) FILTER (brand IN (SELECT brand FROM oem_brands))
    FROM lines
    UNION ALL
    SELECT 'part_costs', count(*), count(product_id_stripped || brand),
        count(*) FILTER (EXISTS (
            FROM part_costs AS part
            WHERE part.part_number_stripped = lines.product_id_stripped AND part.brand = lines.brand
        ))
    FROM lines
)
SELECT lookup_name, probes, probes - keyed AS null_keys, matched, keyed - matched AS unmatched
FROM counted
