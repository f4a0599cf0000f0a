-- uses: fact_rows
SELECT
    order_id, order_type, channel_label, channel_type, currency, total_amount,
    franchiser_channel_tier, franchisee_id, COLUMNS('^item_')
FROM fact_rows
