"""Enrich canceled orders and their items with lookup attributes.

Attributes are grouped into facets. Each facet can be computed independently, reading only the
lookups it requires. The full report combines all facets.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from cancelmart.functions import channel
from cancelmart.functions.columns import ColumnOrName, as_column, is_true
from cancelmart.functions.money import zero_if_null
from cancelmart.plans.franchises import FRANCHISE_COLUMNS, with_franchises
from cancelmart.plans.lookups import (
    ADDRESS,
    CATEGORY,
    CHECKOUT,
    DEALER,
    JOIN_ORDER,
    LEAD,
    LEAD_OWNER,
    LINE,
    LINE_DISCOUNT,
    LISTED_TIER,
    PART_COST,
    SELLER,
    STORE,
    STORE_OWNER,
    Lookup,
)
from cancelmart.plans.populations import (
    canceled_orders,
    join_order_lines,
    prefilter_sources,
    get_reportable_canceled_orders,
)
from cancelmart.sources import Sources
from cancelmart.sources.schemas import ITEM_DISCOUNTS, SHIPPING_DISCOUNTS
from cancelmart.storage import materialize

# Checkout columns that indicate whether an order was routed between storefronts.
ROUTING_COLUMNS = ("source_hash", "fulfillment_hash")


@dataclass(frozen=True)
class Facet:
    """A group of related output `columns` and the lookup columns required to compute them."""

    needs: Mapping[Lookup, tuple[str, ...]]
    columns: Mapping[str, ColumnOrName]

    def outputs(self) -> list[Column]:
        """Return the `columns` expressions aliased to their output names."""
        return [as_column(value).alias(name) for name, value in self.columns.items()]


def enrich(
    orders: DataFrame, sources: Sources, *facets: Facet, keep: Sequence[str] = ()
) -> DataFrame:
    """Return distinct rows of order number, the `keep` columns of `orders` and the facet columns.

    A lookup shared by several facets is joined once, so all facets in a row use the same match.
    """
    return enrich_with_duplicates(orders, sources, *facets, keep=keep).distinct()


def enrich_with_duplicates(
    orders: DataFrame, sources: Sources, *facets: Facet, keep: Sequence[str] = ()
) -> DataFrame:
    """Enrich orders like `enrich`, leaving callers to deduplicate in a downstream shuffle."""
    enriched = orders
    for lookup in JOIN_ORDER:
        required_columns = [
            name for facet in facets for name in facet.needs.get(lookup, ())
        ]
        if required_columns:
            enriched = lookup.attach(enriched, sources, dict.fromkeys(required_columns))
    output_columns = [column for facet in facets for column in facet.outputs()]
    return enriched.select("order_number", *keep, *output_columns)


def type_facet() -> Facet:
    """Return the facet for the order type (wholesale or retail)."""
    return Facet(
        needs={CHECKOUT: ("source_hash",), STORE: ("product",), LEAD: ("product",)},
        columns={"order_type": channel.order_type()},
    )


def channel_type_facet() -> Facet:
    """Return the facet for the credited storefront's product, skipping the owner lookups."""
    return Facet(
        needs={CHECKOUT: ROUTING_COLUMNS, STORE: ("product",), LEAD: ("product",)},
        columns={"channel_type": channel.credited_store_attribute("product")},
    )


def attribution_facet() -> Facet:
    """Return the facet for the storefront credited with the sale and its owner."""
    storefront_columns = ("hash", "product", "customer_id")
    return Facet(
        needs={
            CHECKOUT: ROUTING_COLUMNS,
            STORE: storefront_columns,
            STORE_OWNER: ("account_name",),
            LEAD: storefront_columns,
            LEAD_OWNER: ("account_name",),
        },
        columns={
            "sales_channel_identifier": channel.credited_store_attribute("hash"),
            "sales_channel_type": channel.credited_store_attribute("product"),
            "sales_channel_owner_identifier": channel.credited_store_attribute(
                "customer_id"
            ),
            "sales_channel_owner_label": channel.credited_store_attribute(
                "owner_account_name"
            ),
        },
    )


def label_facet() -> Facet:
    """Return the facet for the sales channel's display name."""
    plugin_columns = ("install_customer_id", "install_url")
    return Facet(
        needs={
            CHECKOUT: ROUTING_COLUMNS,
            STORE: (
                "hash",
                "product",
                "customer_id",
                "name",
                "domain",
                *plugin_columns,
            ),
            STORE_OWNER: ("account_name",),
            LEAD: ("hash", "domain"),
        },
        columns={"sales_channel_label": channel.label()},
    )


def tier_facet(sources: Sources) -> Facet:
    """Return the channel tier facet, using the tier list if given and storefront tiers if not."""
    tier_lookup = LISTED_TIER if sources.tier_list else LEAD
    return Facet(
        needs={
            CHECKOUT: ("source_hash",),
            tier_lookup: ("tier_category",),
            DEALER: ("has_code",),
        },
        columns={"channel_tier": channel.tier()},
    )


def country_facet() -> Facet:
    """Return the facet for the country of the storefront owner, who may not be the seller."""
    return Facet(
        needs={STORE: ("customer_id",), STORE_OWNER: ("country_code",)},
        columns={"seller_country": "store_owner_country_code"},
    )


def order_facet() -> Facet:
    """Return the seller, parent company, location and payment facet. Drops test account orders."""
    return Facet(
        needs={
            SELLER: ("name",),
            CHECKOUT: ("payment_method",),
            ADDRESS: ("country_code", "state_code"),
            STORE: ("customer_id",),
            STORE_OWNER: ("parentid", "parent_name", "country_code", "state"),
        },
        columns={
            "seller_identifier": "customer_id",
            "seller_label": "seller_name",
            "parent_account_identifier": "store_owner_parentid",
            "parent_account_label": "store_owner_parent_name",
            "seller_country": "store_owner_country_code",
            "seller_state_province": "store_owner_state",
            "shipping_country": "address_country_code",
            "shipping_state_province": "address_state_code",
            "initial_successful_payment_method": "checkout_payment_method",
        },
    )


def shipping_discount_facet() -> Facet:
    """Return the shipping discount funding facet. Order amounts repeat in full on every item."""
    return Facet(
        needs={CHECKOUT: SHIPPING_DISCOUNTS},
        columns={name: zero_if_null(f"checkout_{name}") for name in SHIPPING_DISCOUNTS},
    )


def line_facet() -> Facet:
    """Return the facet that expands orders to one row per item. Drops orders without items."""
    return Facet(needs={LINE: ("id",)}, columns={"item_identifier": "line_id"})


def item_facet() -> Facet:
    """Return the facet for an item's part, prices, vehicle and catalog categories."""
    line_columns = {
        "item_part_number": "product_id_stripped",
        "item_brand_label": "brand",
        "item_product_type": "product_type",
        "item_amount": "price",
        "item_core_charge_amount": "core_charge",
        "item_sales_tax": "tax_amount",
        "item_quantity": "quantity",
        "item_vehicle_year_selected": "car_year",
        "item_vehicle_make_selected": "car_make",
        "item_vehicle_model_selected": "car_model",
    }
    category_columns = {
        "item_part_category": "category_name",
        "item_part_subcategory": "sub_category_name",
        "item_part_type": "component_name",
    }
    return Facet(
        needs={
            LINE: (*line_columns.values(), "category_code"),
            CATEGORY: tuple(category_columns.values()),
        },
        columns={
            **_map_lookup_columns(LINE, line_columns),
            **_map_lookup_columns(CATEGORY, category_columns),
        },
    )


def cost_facet() -> Facet:
    """Return the dealer unit cost facet. Orders must already have a `seller_country` column."""
    return Facet(
        needs={LINE: ("product_id_stripped", "brand"), PART_COST: ("cost",)},
        columns={"item_est_dealer_net": zero_if_null("catalog_cost")},
    )


def item_discount_facet() -> Facet:
    """Return the item discount funding facet."""
    return Facet(
        needs={LINE: ("id", "product_id_stripped"), LINE_DISCOUNT: ITEM_DISCOUNTS},
        columns={
            f"item_{name}": zero_if_null(f"discount_{name}") for name in ITEM_DISCOUNTS
        },
    )


def _map_lookup_columns(lookup: Lookup, columns: Mapping[str, str]) -> dict[str, str]:
    return {output: f"{lookup.prefix}_{name}" for output, name in columns.items()}


def _enrich_canceled_orders(
    spark: SparkSession, location: str, *facets: Facet
) -> DataFrame:
    sources = Sources(spark, location)
    return enrich(canceled_orders(sources), sources, *facets)


def _enrich_items(orders: DataFrame, sources: Sources, *facets: Facet) -> DataFrame:
    orders = materialize(orders)
    return enrich(
        orders, prefilter_sources(orders, sources, "order_lines"), line_facet(), *facets
    )


def order_type_classification(spark: SparkSession, location: str) -> DataFrame:
    """Classify canceled orders as wholesale or retail. Conflicting lookup rows can yield both."""
    return _enrich_canceled_orders(spark, location, type_facet())


def storefront_roles(spark: SparkSession, location: str) -> DataFrame:
    """Return each canceled order's own storefront and its lead storefront.

    Use this to audit channel attribution when the credit for a sale is disputed.
    """
    attributes = ("hash", "product", "customer_id", "owner_account_name")
    names = [
        f"{role}_{attribute}" for role in ("store", "lead") for attribute in attributes
    ]
    credit_flag = {"credited_to_lead": is_true(channel.is_credited_to_lead())}
    roles_facet = Facet(
        attribution_facet().needs, {name: name for name in names} | credit_flag
    )
    return _enrich_canceled_orders(spark, location, roles_facet)


def channel_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Attribute each canceled order to its own storefront or its lead storefront.

    If the credited storefront is unknown, the channel is null, with no fallback to the other one.
    """
    return _enrich_canceled_orders(spark, location, attribution_facet())


def channel_label(spark: SparkSession, location: str) -> DataFrame:
    """Label each canceled order's channel with its domain, shop name, plugin URL or counter.

    Missing labels fall back to a storefront hash; `channel_label_gaps` reports the cause.
    """
    return _enrich_canceled_orders(spark, location, label_facet())


def channel_tier(
    spark: SparkSession, location: str, tier_list: str | None = None
) -> DataFrame:
    """Assign each canceled order a tier: superstore lead, dealer with a dealer code, or other.

    An order gets two tiers if its seller has accounts both with and without a dealer code.
    `tier_list` is a CSV file of superstores that overrides the storefront tiers.
    """
    sources = Sources(spark, location, tier_list)
    return enrich(canceled_orders(sources), sources, tier_facet(sources))


def order_attribute_lookups(spark: SparkSession, location: str) -> DataFrame:
    """Return seller, parent company, locations and payment of non-test sellers' canceled orders."""
    return _enrich_canceled_orders(spark, location, order_facet())


def canceled_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Return the items of non-test sellers' canceled orders with prices, vehicle and categories."""
    sources = Sources(spark, location)
    orders = get_reportable_canceled_orders(sources).select("order_number")
    return _enrich_items(orders, sources, item_facet())


def franchise_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Join each canceled item to the seller's franchises that carry the item's brand.

    This limits each manufacturer to cancellations of its own brands. The seller's other accounts
    collapse into a single row with null franchise columns.
    """
    sources = Sources(spark, location)
    orders = materialize(canceled_orders(sources).select("order_number", "customer_id"))
    items = join_order_lines(orders, sources, "id", "brand").withColumnsRenamed(
        {
            "id": "item_identifier",
            "brand": "item_brand_label",
            "customer_id": "seller_identifier",
        }
    )
    joined = with_franchises(items, sources)
    return joined.select(
        "order_number", "item_identifier", *FRANCHISE_COLUMNS
    ).distinct()


def item_dealer_net(spark: SparkSession, location: str) -> DataFrame:
    """Look up each canceled item's dealer unit cost, defaulting to 0.00 if the catalog has none.

    Costs vary by country; the lookup uses the storefront owner's country.
    """
    sources = Sources(spark, location)
    orders_with_country = enrich(canceled_orders(sources), sources, country_facet())
    return _enrich_items(orders_with_country, sources, cost_facet())


def discount_funding_split(spark: SparkSession, location: str) -> DataFrame:
    """Return the manufacturer-funded and retailer-funded discounts for each canceled item.

    Shipping discounts are order-level amounts repeated on each item; see
    `promotion_funding_summary` for totals.
    """
    sources = Sources(spark, location)
    orders = canceled_orders(sources).select("order_number")
    return _enrich_items(
        orders, sources, shipping_discount_facet(), item_discount_facet()
    )
