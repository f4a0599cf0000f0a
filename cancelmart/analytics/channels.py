"""Cancellations by sales channel and by franchise."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, grouping_id

from cancelmart.analytics.rates import pooled_rate, rate_aggregates
from cancelmart.functions.channel import SUPERSTORE_TIER
from cancelmart.functions.money import line_value, sum_amounts
from cancelmart.operators.hierarchy import expand_hierarchy
from cancelmart.operators.joins import join_on, with_group_totals, with_match_flag
from cancelmart.plans.enrichment import (
    channel_type_facet,
    enrich,
    tier_facet,
    type_facet,
)
from cancelmart.plans.franchises import dealer_brands
from cancelmart.plans.populations import (
    canceled_orders,
    identified_lines,
    filter_real_sellers,
    get_placed_orders,
    get_reportable_canceled_lines,
)
from cancelmart.sources import Sources

CUBE_DIMENSIONS = ("channel_type", "order_type", "franchiser_channel_tier")
SALES_GEOGRAPHY = ("region", "area", "market")


def _aggregate_orders_by_channel(sources: Sources) -> DataFrame:
    """Return one row per fact table order and dimension combination, with its `items` count.

    The cube dimensions are order-level attributes, so each combination covers all of the order's
    items and the fact table's item-level lookups can be skipped.
    """
    lines_by_order = identified_lines(sources).groupBy("order_number")
    item_counts = lines_by_order.agg(count_distinct("id").alias("items"))
    orders = filter_real_sellers(
        canceled_orders(sources).join(item_counts, "order_number"), sources
    )
    facets = (channel_type_facet(), type_facet(), tier_facet(sources))
    measures = ["order_currency", "total_amount", "items"]
    return enrich(orders, sources, *facets, keep=measures).withColumnsRenamed(
        {"order_currency": "currency", "channel_tier": "franchiser_channel_tier"}
    )


def channel_cancellation_cube(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate the fact table into a cube over channel type, order type and tier.

    `grouping_level` is a bitmask with a bit set for each rolled-up dimension. Grouping sets are
    computed per order first, so an order with multiple rows is counted only once per cell.
    """
    order_cols = ["order_number", "currency", "total_amount", "items"]
    grouping_sets = [
        [*order_cols, *subset]
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for subset in combinations(CUBE_DIMENSIONS, size)
    ]
    order_cells = (
        _aggregate_orders_by_channel(Sources(spark, location))
        .groupingSets(grouping_sets, *order_cols, *CUBE_DIMENSIONS)
        .agg(grouping_id().cast("int").alias("grouping_level"))
    )
    return order_cells.groupBy("grouping_level", "currency", *CUBE_DIMENSIONS).agg(
        count("*").alias("order_count"),
        F.sum("items").alias("item_count"),
        sum_amounts("total_amount").alias("canceled_amount"),
    )


def lead_routing_cancellations(spark: SparkSession, location: str) -> DataFrame:
    """Compare the cancellation rates of the sellers to which each storefront routes its orders.

    A rate well above `source_cancel_rate`, the storefront's overall rate, indicates that the seller
    is losing a disproportionate share of its leads.
    """
    sources = Sources(spark, location)
    routed_orders = (
        sources["order_checkouts"]
        .filter(col("source_hash") != col("fulfillment_hash"))
        .select("order_number", "source_hash")
        .distinct()
    )
    seller_rates = (
        join_on(
            routed_orders,
            get_placed_orders(sources["order_feed"], "customer_id"),
            ["order_number"],
        )
        .groupBy("source_hash", "customer_id")
        .agg(*rate_aggregates())
    )
    superstores = (
        sources["storefronts"]
        .filter(col("tier_category") == SUPERSTORE_TIER)
        .withColumnRenamed("hash", "source_hash")
    )
    with_source_rate = with_group_totals(
        seller_rates, ["source_hash"], source_cancel_rate=pooled_rate()
    )
    return with_match_flag(with_source_rate, superstores, ["source_hash"], "is_tier_1")


def franchise_region_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up canceled lines by the sales geography of the manufacturer that owns their brand.

    If a seller has franchises in two markets, its lines count in both, but only once per region.
    """
    sources = Sources(spark, location)
    franchise_keys = ["customer_id", "brand"]
    lines = get_reportable_canceled_lines(sources, "customer_id", "order_currency")
    order_brand_totals = lines.groupBy(
        "order_number", "order_currency", *franchise_keys
    ).agg(count("*").alias("lines"), F.sum(line_value()).alias("value"))
    markets = dealer_brands(sources).select(
        col("cid").alias("customer_id"), "brand", "oem_account_id", *SALES_GEOGRAPHY
    )
    return (
        join_on(
            order_brand_totals,
            expand_hierarchy(markets, SALES_GEOGRAPHY),
            franchise_keys,
        )
        .groupBy("depth", "order_currency", "oem_account_id", *SALES_GEOGRAPHY)
        .agg(
            count_distinct("order_number").alias("order_count"),
            F.sum("lines").alias("line_count"),
            sum_amounts("value").alias("line_value"),
        )
    )
