-- The fact table that a full rebuild would give at each run, with the report's brand owner.
-- uses: item_matches
SELECT DISTINCT
    run_number,
    franchise.oem_cid AS brand_owner_id,
    order_number AS order_id,
    channel_order_number AS channel_order_id,
    parent_order_number AS parent_order_id,
    placed_ts AS placed_at,
    updated_ts,
    order_status,
    cancel_reason,
    order_substatus,
    buyer_comments,
    order_currency AS currency,
    shipping_amount,
    shipping_tax_amount,
    shipping_discount_amount,
    admin_discount_amount,
    handling_amount,
    handling_tax_amount,
    subtotal_amount,
    total_amount,
    retail_delivery_fee,
    shipping_insurance_amount AS shipping_insurance,
    order_type,
    channel_label,
    channel_tier AS franchiser_channel_tier,
    credited.hash AS channel_id,
    credited.product AS channel_type,
    credited.customer_id AS channel_owner_id,
    credited_owner_name AS channel_owner_label,
    seller.id AS seller_id,
    seller.name AS seller_label,
    store_owner.parentid AS parent_company_id,
    store_owner.parent_name AS parent_company_label,
    store_owner.country_code AS seller_country,
    store_owner.state AS seller_state_province,
    address.country_code AS shipping_country,
    address.state_code AS shipping_state_province,
    checkout.payment_method AS payment_method_type,
    coalesce(checkout.manufacturer_shipping_discount_amount, 0)
        AS manufacturer_shipping_discount_amount,
    coalesce(checkout.retailer_shipping_discount_amount, 0) AS retailer_shipping_discount_amount,
    franchise.oem_account_id AS franchiser_id,
    franchise.oem_account AS franchiser_label,
    franchise.account_id AS franchisee_id,
    franchise.account_name AS franchisee_label,
    franchise.dealer_code AS franchisee_dealer_code,
    franchise.dealer_name AS franchisee_dealer_name,
    franchise.region AS franchiser_sales_region_primary,
    franchise.area AS franchiser_sales_region_secondary,
    franchise.market AS franchiser_sales_region_tertiary,
    line.id AS item_id,
    line.product_id_stripped AS item_part_number,
    line.brand AS item_brand_label,
    line.product_type AS item_product_type,
    line.car_year AS item_vehicle_year,
    line.car_make AS item_vehicle_make,
    line.car_model AS item_vehicle_model,
    line.quantity AS item_quantity,
    line.price AS item_price,
    line.core_charge AS item_core_charge_amount,
    line.tax_amount AS item_sales_tax_amount,
    dealer_net AS item_est_dealer_net,
    category.category_name AS item_category,
    category.sub_category_name AS item_subcategory,
    category.component_name AS item_type,
    coalesce(discount.manufacturer_item_discount_amount, 0) AS manufacturer_item_discount_amount,
    coalesce(discount.retailer_item_discount_amount, 0) AS retailer_item_discount_amount
FROM item_matches AS matched
JOIN sellers AS seller ON seller.id = matched.customer_id AND seller.is_test_account = 0
LEFT JOIN ship_addresses AS address ON address.id = matched.shipping_address_id
