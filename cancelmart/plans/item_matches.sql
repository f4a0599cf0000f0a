-- Per run, every combination of lookup rows that a canceled order's identified line matches.
-- uses: order_matches
SELECT
    matched.*,
    line,
    category,
    discount,
    coalesce(part.cost, 0) AS dealer_net,
    if(owned.brand IS NULL, NULL, dealer) AS franchise
FROM order_matches AS matched
JOIN order_lines AS line ON line.order_number = matched.order_number AND line.id IS NOT NULL
LEFT JOIN part_categories AS category ON category.category_code = line.category_code
LEFT JOIN line_discounts AS discount
    ON discount.order_number = line.order_number
    AND discount.id = line.id
    AND discount.product_id_stripped = line.product_id_stripped
LEFT JOIN part_costs AS part
    ON part.part_number_stripped = line.product_id_stripped
    AND part.brand = line.brand
    AND part.country = store_owner.country_code
LEFT JOIN oem_brands AS owned
    ON owned.account_id = dealer.oem_account_id AND owned.brand = line.brand
