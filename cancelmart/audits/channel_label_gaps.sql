-- uses: order_matches
WITH explained AS (
    SELECT
        order_number,
        credited.hash AS channel_id,
        CASE
            WHEN credited.hash IS NULL THEN 'unknown_storefront'
            WHEN sent_by_origin OR store.product IN ('Webstore', 'Wholesale')
                THEN if(credited.domain IS NULL, 'no_domain', NULL)
            WHEN store.product IN ('eBay', 'Amazon', 'Walmart')
                THEN if(store.name IS NULL, 'no_shop_name', NULL)
            WHEN store.product = 'VirtualPartsCounter'
                THEN if(store_owner.account_name IS NULL, 'no_account_name', NULL)
            WHEN store.product IS DISTINCT FROM 'PluginStore' THEN 'unlisted_product'
            WHEN store.install_url IS NULL THEN 'no_install_url'
            WHEN (store.install_customer_id = store.customer_id) IS NOT TRUE
                THEN 'not_installed_by_owner'
        END AS gap
    FROM order_matches
    WHERE run_number = 3
)
SELECT
    channel_id, gap, count(DISTINCT order_number) AS order_count, min(order_number) AS example_order
FROM explained
WHERE gap IS NOT NULL
GROUP BY ALL
