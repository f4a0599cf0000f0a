-- uses: fact_rows
SELECT
    buyer_comments, order_id, channel_id, shipping_insurance, franchiser_id, franchiser_label,
    shipping_country, shipping_state_province, franchisee_label, item_id,
    COLUMNS('^(parent_company|channel_owner|franchisee_dealer|franchiser_sales_region|seller)_')
FROM fact_rows
