-- uses: fact_rows
WITH cells AS (
    SELECT
        grouping(channel_type, order_type, franchiser_channel_tier)::INTEGER AS grouping_level,
        currency,
        channel_type,
        order_type,
        franchiser_channel_tier,
        count(DISTINCT order_id) AS order_count,
        count(DISTINCT (order_id, item_id)) AS item_count,
        list(DISTINCT {'id': order_id, 'amount': total_amount}) AS totals
    FROM fact_rows
    GROUP BY currency, CUBE (channel_type, order_type, franchiser_channel_tier)
)
SELECT
    * EXCLUDE (totals),
    coalesce(list_sum([total.amount FOR total IN totals]), 0) AS canceled_amount
FROM cells
