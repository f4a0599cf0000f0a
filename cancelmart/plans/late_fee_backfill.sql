-- uses: orders_seen_by_run
SELECT
    fresh.order_number,
    coalesce(kept.updated_ts, fresh.updated_ts) AS updated_ts,
    coalesce(kept.retail_delivery_fee, fresh.retail_delivery_fee) AS retail_delivery_fee,
    coalesce(kept.shipping_insurance_amount, fresh.shipping_insurance_amount)
        AS shipping_insurance_amount,
    CASE
        WHEN kept.order_number IS NULL THEN 'inserted'
        WHEN kept.retail_delivery_fee IS NULL AND fresh.retail_delivery_fee IS NOT NULL
            THEN 'backfilled'
        WHEN kept.shipping_insurance_amount IS NULL AND fresh.shipping_insurance_amount IS NOT NULL
            THEN 'backfilled'
        ELSE 'unchanged'
    END AS merge_action
FROM orders_seen_by_run AS fresh
LEFT JOIN orders_seen_by_run AS kept
    ON kept.order_number = fresh.order_number AND kept.run_number = 2
WHERE fresh.run_number = 3 AND fresh.order_number IS NOT NULL
