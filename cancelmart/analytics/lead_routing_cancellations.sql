-- uses: placed_orders
WITH routed AS (
    SELECT
        source_hash,
        customer_id,
        count(DISTINCT order_number) AS order_count,
        count(DISTINCT order_number) FILTER (canceled) AS canceled_count
    FROM placed_orders
    JOIN order_checkouts USING (order_number)
    WHERE source_hash <> fulfillment_hash
    GROUP BY ALL
)
SELECT
    *,
    canceled_count / order_count AS cancel_rate,
    sum(canceled_count) OVER origin / sum(order_count) OVER origin AS source_cancel_rate,
    source_hash IN (SELECT hash FROM storefronts WHERE tier_category = 'Tier 1') AS is_tier_1
FROM routed
WINDOW origin AS (PARTITION BY source_hash)
