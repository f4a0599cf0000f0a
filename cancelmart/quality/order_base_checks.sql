-- uses: canceled_order_base
WITH null_counts AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (
        channel_order_number, cancel_reason, order_substatus, buyer_comments, parent_order_number,
        shipping_address_id
    )))
    FROM canceled_order_base
),
negative_counts AS (
    SELECT count(nullif(COLUMNS('_amount$|_fee$') < 0, false)) FROM canceled_order_base
),
repeated AS (
    SELECT order_number FROM canceled_order_base GROUP BY ALL HAVING count(order_number) > 1
),
results (check_name, column_name, failures) AS (
    SELECT 'not_empty', '*', (count(*) = 0)::BIGINT FROM canceled_order_base
    UNION ALL
    SELECT 'unique', 'order_number', count(*) FROM repeated
    UNION ALL
    SELECT 'accepted_values', 'order_status', count(*) FILTER (order_status <> 'Canceled')
    FROM canceled_order_base
    UNION ALL
    SELECT 'not_null', * FROM (UNPIVOT null_counts ON COLUMNS(*))
    UNION ALL
    SELECT 'amount_non_negative', * FROM (UNPIVOT negative_counts ON COLUMNS(*))
)
SELECT *, 'error' AS severity, if(failures = 0, 'pass', 'error') AS status
FROM results
