"""Sales-channel rules.

An order involves up to two storefronts: the one that took it (columns `store_*`) and the one where
the buyer started (columns `lead_*`). plans/lookups.py supplies these columns.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, when

# Storefront products.
SUPPLIER_STORE = "SupplierStore"
PARTS_COUNTER = "VirtualPartsCounter"
PLUGIN_STORE = "PluginStore"
WEBSTORE = "Webstore"
WHOLESALE = "Wholesale"
MARKETPLACES = ("eBay", "Amazon", "Walmart")

# The non-wholesale order type and the channel tiers.
RETAIL = "Retail"
SUPERSTORE_TIER = "Tier 1"
DEALER_TIER = "Tier 3"
OTHER_TIER = "Other"


def is_credited_to_lead() -> Column:
    """Return true if the sale is attributed to the lead storefront.

    A supplier store only fulfills orders for other storefronts. A parts counter does so when the
    order was routed to it from another storefront.
    """
    product = col("store_product")
    is_routed = col("checkout_source_hash") != col("checkout_fulfillment_hash")
    return (product == SUPPLIER_STORE) | ((product == PARTS_COUNTER) & is_routed)


def credited_store_attribute(attribute: str) -> Column:
    """Return an attribute of the credited storefront, or null if that storefront is unknown."""
    lead_value = col(f"lead_{attribute}")
    store_value = col(f"store_{attribute}")
    return when(is_credited_to_lead(), lead_value).otherwise(store_value)


def label() -> Column:
    """Return the sales channel's display name, falling back to a storefront hash."""
    return coalesce(_readable_label(), "lead_hash", "store_hash")


def missing_label_reason() -> Column:
    """Return the reason the channel has no display name, or null if it has one."""
    product = col("store_product")
    return (
        when(_readable_label().isNotNull(), None)
        .when(credited_store_attribute("hash").isNull(), "unknown_storefront")
        .when(is_credited_to_lead() | product.isin(WEBSTORE, WHOLESALE), "no_domain")
        .when(product.isin(*MARKETPLACES), "no_shop_name")
        .when(product == PARTS_COUNTER, "no_account_name")
        .when(
            (product == PLUGIN_STORE) & col("store_install_url").isNull(),
            "no_install_url",
        )
        .when(product == PLUGIN_STORE, "not_installed_by_owner")
        .otherwise("unlisted_product")
    )


def _readable_label() -> Column:
    return when(is_credited_to_lead(), col("lead_domain")).otherwise(_store_label())


def _store_label() -> Column:
    """Return the display name of the storefront that took the order, based on its product."""
    product = col("store_product")
    owner_id = col("store_customer_id")
    counter_name = concat(
        lit("VPC "), owner_id.cast("string"), lit(" "), "store_owner_account_name"
    )
    installed_by_owner = col("store_install_customer_id") == owner_id
    return (
        when(product.isin(WEBSTORE, WHOLESALE), col("store_domain"))
        .when(product.isin(*MARKETPLACES), col("store_name"))
        .when(product == PARTS_COUNTER, counter_name)
        .when((product == PLUGIN_STORE) & installed_by_owner, col("store_install_url"))
    )


def order_type() -> Column:
    """Classify wholesale storefront sales and child purchase orders as wholesale, else retail."""
    product = col("store_product")
    channel_product = when(product == SUPPLIER_STORE, col("lead_product")).otherwise(
        product
    )
    is_child_po = (col("type") == "PURCHASE_ORDER") & col(
        "parent_order_number"
    ).isNotNull()
    return when((channel_product == WHOLESALE) | is_child_po, WHOLESALE).otherwise(
        RETAIL
    )


def tier() -> Column:
    """Return the channel tier. Superstore leads take precedence over dealers with a dealer code."""
    return (
        when(col("lead_tier_category") == SUPERSTORE_TIER, SUPERSTORE_TIER)
        .when(col("dealer_has_code"), DEALER_TIER)
        .otherwise(OTHER_TIER)
    )
