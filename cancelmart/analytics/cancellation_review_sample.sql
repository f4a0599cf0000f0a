-- uses: canceled_orders
WITH drawn AS (
    SELECT
        order_number,
        date_trunc('month', updated_ts)::DATE AS cancel_month,
        cancel_reason,
        buyer_comments,
        count(*) OVER (PARTITION BY cancel_month, cancel_reason) AS stratum_size
    FROM canceled_orders
    QUALIFY row_number() OVER (
        PARTITION BY cancel_month, cancel_reason ORDER BY sha256(order_number)
    ) <= 20
)
SELECT *, stratum_size / count(*) OVER (PARTITION BY cancel_month, cancel_reason) AS weight
FROM drawn
