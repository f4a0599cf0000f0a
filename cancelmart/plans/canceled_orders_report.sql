-- uses: fact_rows_by_run
SELECT
    order_type AS sales_order_type,
    item_id AS sales_order_item_identifier,
    item_price AS sales_order_item_amount,
    item_est_dealer_net AS sales_order_item_est_dealer_net,
    order_id AS sales_order_identifier,
    seller_id AS sales_order_seller_identifier,
    item_type AS sales_order_item_part_type,
    channel_owner_label AS sales_order_sales_channel_owner_label,
    brand_owner_id AS sales_order_item_brand_owner_identifier,
    franchiser_label AS sales_order_item_brand_owner_label,
    franchisee_id AS sales_order_item_franchisee_id,
    franchiser_channel_tier AS sales_order_channel_tier,
    channel_type AS sales_order_sales_channel_type,
    channel_id AS sales_order_sales_channel_identifier,
    channel_label AS sales_order_sales_channel_label,
    updated_ts AS sales_order_updated_time_stamp,
    cancel_reason AS sales_order_cancel_reason,
    currency AS sales_order_currency,
    total_amount AS sales_order_total_amount,
    retail_delivery_fee AS sales_order_retail_delivery_fee,
    shipping_country AS sales_order_shipping_country,
    seller_country AS sales_order_seller_country,
    item_quantity AS sales_order_item_quantity
FROM fact_rows_by_run
WHERE run_number = 3
