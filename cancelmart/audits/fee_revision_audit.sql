-- uses: canceled_order_base, fee_records
WITH latest AS (
    FROM fee_records
    QUALIFY row_number() OVER (
        PARTITION BY order_number
        ORDER BY updated_ts DESC NULLS LAST, extra_id DESC
    ) = 1
)
SELECT
    order_number,
    kept.updated_ts AS canceled_ts,
    latest.updated_ts AS revised_ts,
    kept.retail_delivery_fee AS kept_retail_delivery_fee,
    latest.retail_delivery_fee AS latest_retail_delivery_fee,
    kept.shipping_insurance_amount AS kept_shipping_insurance_amount,
    latest.shipping_insurance_amount AS latest_shipping_insurance_amount
FROM canceled_order_base AS kept
JOIN latest USING (order_number)
WHERE kept.retail_delivery_fee IS DISTINCT FROM latest.retail_delivery_fee
    OR kept.shipping_insurance_amount IS DISTINCT FROM latest.shipping_insurance_amount
