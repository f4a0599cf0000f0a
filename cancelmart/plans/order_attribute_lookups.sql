-- uses: canceled_orders
SELECT DISTINCT
    canceled.order_number,
    seller.id AS seller_identifier,
    seller.name AS seller_label,
    store_owner.parentid AS parent_account_identifier,
    store_owner.parent_name AS parent_account_label,
    store_owner.country_code AS seller_country,
    store_owner.state AS seller_state_province,
    address.country_code AS shipping_country,
    address.state_code AS shipping_state_province,
    checkout.payment_method AS initial_successful_payment_method
FROM canceled_orders AS canceled
JOIN sellers AS seller ON seller.id = canceled.customer_id AND seller.is_test_account = 0
LEFT JOIN storefronts AS store ON store.hash = canceled.product_hash
LEFT JOIN sellers AS store_owner ON store_owner.id = store.customer_id
LEFT JOIN ship_addresses AS address ON address.id = canceled.shipping_address_id
LEFT JOIN order_checkouts AS checkout ON checkout.order_number = canceled.order_number
