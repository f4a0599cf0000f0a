-- uses: order_matches
SELECT DISTINCT
    order_number,
    store.hash AS store_hash,
    store.product AS store_product,
    store.customer_id AS store_customer_id,
    store_owner.account_name AS store_owner_account_name,
    origin.hash AS lead_hash,
    origin.product AS lead_product,
    origin.customer_id AS lead_customer_id,
    origin_owner.account_name AS lead_owner_account_name,
    sent_by_origin AS credited_to_lead
FROM order_matches
WHERE run_number = 3
