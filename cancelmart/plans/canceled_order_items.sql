-- uses: real_canceled_lines
SELECT DISTINCT
    order_number,
    id AS item_identifier,
    product_id_stripped AS item_part_number,
    brand AS item_brand_label,
    product_type AS item_product_type,
    price AS item_amount,
    core_charge AS item_core_charge_amount,
    tax_amount AS item_sales_tax,
    quantity AS item_quantity,
    car_year AS item_vehicle_year_selected,
    car_make AS item_vehicle_make_selected,
    car_model AS item_vehicle_model_selected,
    category_name AS item_part_category,
    sub_category_name AS item_part_subcategory,
    component_name AS item_part_type
FROM real_canceled_lines
LEFT JOIN part_categories USING (category_code)
