WITH keyed (table_name, key_1, key_2, key_3, content) AS (
    SELECT 'order_lines', id, '', '', to_json(t) FROM order_lines AS t
    UNION ALL
    SELECT 'order_checkouts', order_number, '', '', to_json(t) FROM order_checkouts AS t
    UNION ALL
    SELECT 'line_discounts', id, order_number, product_id_stripped, to_json(t)
    FROM line_discounts AS t
    UNION ALL
    SELECT 'sellers', id::VARCHAR, '', '', to_json(t) FROM sellers AS t
    UNION ALL
    SELECT 'storefronts', hash, '', '', to_json(t) FROM storefronts AS t
    UNION ALL
    SELECT 'dealer_accounts', cid::VARCHAR, '', '', to_json(t) FROM dealer_accounts AS t
    UNION ALL
    SELECT 'part_costs', part_number_stripped, brand, country, to_json(t) FROM part_costs AS t
    UNION ALL
    SELECT 'part_categories', category_code, '', '', to_json(t) FROM part_categories AS t
    UNION ALL
    SELECT 'oem_brands', account_id, brand, '', to_json(t) FROM oem_brands AS t
)
SELECT
    table_name, key_1, key_2, key_3,
    count(*) AS row_count,
    count(DISTINCT json_merge_patch(content, '{"loaded_at": null}')) AS variant_count,
    variant_count > 1 AS conflicting
FROM keyed
WHERE key_1 || key_2 || key_3 IS NOT NULL
GROUP BY table_name, key_1, key_2, key_3
HAVING row_count > 1
