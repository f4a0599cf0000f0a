-- uses: item_matches
SELECT DISTINCT
    order_number,
    line.id AS item_identifier,
    coalesce(checkout.manufacturer_shipping_discount_amount, 0)
        AS manufacturer_shipping_discount_amount,
    coalesce(checkout.retailer_shipping_discount_amount, 0) AS retailer_shipping_discount_amount,
    coalesce(discount.manufacturer_item_discount_amount, 0)
        AS item_manufacturer_item_discount_amount,
    coalesce(discount.retailer_item_discount_amount, 0) AS item_retailer_item_discount_amount
FROM item_matches
WHERE run_number = 3
