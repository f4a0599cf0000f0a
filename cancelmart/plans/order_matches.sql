-- Per run, every combination of order-level lookup rows that a canceled order matches.
-- uses: orders_seen_by_run
WITH matched AS (
    SELECT
        seen.*,
        checkout,
        store,
        store_owner,
        origin,
        dealer,
        coalesce(
            store.product = 'SupplierStore'
            OR (store.product = 'VirtualPartsCounter' AND source_hash <> fulfillment_hash),
            false
        ) AS sent_by_origin,
        if(sent_by_origin, origin, store) AS credited
    FROM orders_seen_by_run AS seen
    LEFT JOIN order_checkouts AS checkout ON checkout.order_number = seen.order_number
    LEFT JOIN storefronts AS store ON store.hash = seen.product_hash
    LEFT JOIN sellers AS store_owner ON store_owner.id = store.customer_id
    LEFT JOIN storefronts AS origin ON origin.hash = checkout.source_hash
    LEFT JOIN dealer_accounts AS dealer ON dealer.cid = seen.customer_id
    WHERE seen.order_number IS NOT NULL
)
SELECT
    matched.*,
    origin_owner,
    if(
        store.product = 'Wholesale'
        OR (store.product, origin.product) IS NOT DISTINCT FROM ('SupplierStore', 'Wholesale')
        OR (type = 'PURCHASE_ORDER' AND parent_order_number IS NOT NULL),
        'Wholesale',
        'Retail'
    ) AS order_type,
    if(sent_by_origin, origin_owner.account_name, store_owner.account_name) AS credited_owner_name,
    coalesce(
        if(
            sent_by_origin,
            origin.domain,
            MAP {
                'VirtualPartsCounter':
                    format('VPC {} {}', store.customer_id, store_owner.account_name),
                'Wholesale': store.domain,
                'Webstore': store.domain,
                'eBay': store.name,
                'Amazon': store.name,
                'Walmart': store.name,
                'PluginStore':
                    if(store.install_customer_id = store.customer_id, store.install_url, NULL)
            }[store.product]
        ),
        origin.hash,
        store.hash
    ) AS channel_label,
    if(
        origin.tier_category = 'Tier 1', 'Tier 1', if(dealer.dealer_code IS NULL, 'Other', 'Tier 3')
    ) AS channel_tier
FROM matched
LEFT JOIN sellers AS origin_owner ON origin_owner.id = origin.customer_id
