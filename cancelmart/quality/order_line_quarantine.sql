WITH checked AS (
    SELECT
        *,
        concat_ws(
            ',',
            if(core_charge < 0, 'core_charge:amount_non_negative', NULL),
            if(core_charge IS NULL, 'core_charge:not_null', NULL),
            if(id IS NULL, 'id:not_null', NULL),
            if(order_number IS NULL, 'order_number:not_null', NULL),
            if(price < 0, 'price:amount_non_negative', NULL),
            if(price IS NULL, 'price:not_null', NULL),
            if(product_id_stripped IS NULL, 'product_id_stripped:not_null', NULL),
            if(quantity IS NULL, 'quantity:not_null', NULL),
            if(quantity <= 0, 'quantity:quantity_positive', NULL),
            if(tax_amount < 0, 'tax_amount:amount_non_negative', NULL),
            if(tax_amount IS NULL, 'tax_amount:not_null', NULL)
        ) AS failed_checks
    FROM (SELECT *, count(*) AS copies FROM order_lines GROUP BY ALL)
)
SELECT *, if(failed_checks = 'product_id_stripped:not_null', 'warn', 'error') AS severity
FROM checked
WHERE failed_checks <> ''
