-- uses: real_canceled_orders
WITH substatuses AS (
    SELECT
        date_trunc('month', updated_ts)::DATE AS cancel_month,
        coalesce(nullif(lower(trim(cancel_reason, ' ')), ''), 'unknown') AS reason,
        order_substatus,
        count(*) AS uses
    FROM real_canceled_orders
    GROUP BY ALL
),
shares AS (
    SELECT
        cancel_month,
        reason,
        sum(uses)::BIGINT AS order_count,
        sum(uses) / sum(sum(uses)) OVER (PARTITION BY cancel_month) AS order_share,
        any_value(order_substatus ORDER BY uses DESC, order_substatus) AS top_substatus
    FROM substatuses
    GROUP BY cancel_month, reason
)
SELECT
    *,
    order_share - (
        SELECT sum(if(earlier.reason = shares.reason, earlier.order_share, 0))
        FROM shares AS earlier
        WHERE earlier.cancel_month + INTERVAL 1 MONTH = shares.cancel_month
    ) AS share_change
FROM shares
