-- uses: item_matches
SELECT DISTINCT
    order_number,
    line.id AS item_identifier,
    franchise.oem_cid AS item_brand_owner_identifier,
    franchise.oem_account AS item_brand_owner_label,
    franchise.oem_account_id AS item_franchiser_account_identifier,
    franchise.oem_account AS item_franchiser_account_label,
    franchise.account_id AS item_franchisee_id,
    franchise.account_name AS item_franchisee_label,
    franchise.dealer_code AS item_franchisee_code,
    franchise.dealer_name AS item_franchisee_name,
    franchise.region AS item_franchiser_geographic_level_1,
    franchise.area AS item_franchiser_geographic_level_2,
    franchise.market AS item_franchiser_geographic_level_3
FROM item_matches
WHERE run_number = 3
