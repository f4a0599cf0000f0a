-- uses: fact_rows
SELECT
    order_id,
    item_id,
    count(*) AS row_count,
    count(DISTINCT [franchisee_id]) AS franchisee_count,
    count(DISTINCT [channel_label]) AS channel_label_count,
    count(DISTINCT [franchiser_channel_tier]) AS tier_count,
    count(DISTINCT [item_est_dealer_net]) AS cost_count,
    sum(item_value) - max(item_value) AS overstated_value
FROM (SELECT *, coalesce(item_price * item_quantity, 0) AS item_value FROM fact_rows)
GROUP BY order_id, item_id
HAVING row_count > 1
