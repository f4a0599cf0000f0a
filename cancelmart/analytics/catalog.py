"""Cancellations by part, category and vehicle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, desc

from cancelmart.analytics.rates import rate_aggregates
from cancelmart.functions.columns import all_not_null, sum_counts
from cancelmart.functions.feed import is_cancellation, normalized_reason
from cancelmart.functions.money import line_value, sum_amounts
from cancelmart.operators.hierarchy import expand_hierarchy
from cancelmart.operators.joins import join_on
from cancelmart.operators.ranking import top_n_per_key
from cancelmart.plans.populations import (
    identified_lines,
    filter_real_sellers,
    get_placed_orders,
    get_reportable_canceled_lines,
)
from cancelmart.sources import Sources

CATEGORY_LEVELS = ("category_name", "sub_category_name", "component_name")
VEHICLE_COLUMNS = ("car_make", "car_model", "car_year")
FITMENT_REASON = "fitment issue"


def part_category_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up canceled lines, units and value by component, subcategory, category and grand total.

    A category code mapped to two components counts in both, but only once in shared ancestors.
    """
    sources = Sources(spark, location)
    code_totals = (
        get_reportable_canceled_lines(sources, "order_currency")
        .groupBy("order_currency", "category_code")
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("quantity"),
            F.sum(line_value()).alias("value"),
        )
    )
    categorized = join_on(
        code_totals, sources["part_categories"].distinct(), ["category_code"], "left"
    )
    return (
        expand_hierarchy(categorized, CATEGORY_LEVELS)
        .groupBy("depth", "order_currency", *CATEGORY_LEVELS)
        .agg(
            F.sum("lines").alias("line_count"),
            sum_counts("quantity").alias("units"),
            sum_amounts("value").alias("line_value"),
        )
    )


def top_canceled_parts(
    spark: SparkSession, location: str, per_brand: int = 10
) -> DataFrame:
    """Return each brand's top parts by canceled units, with their share of the brand total.

    `seller_count` helps distinguish a problem with the part from a stock-out at one seller.
    """
    sources = Sources(spark, location)
    part_keys = ["brand", "product_id_stripped"]
    # Each order has one seller, so a part's order counts are additive across sellers.
    seller_totals = (
        get_reportable_canceled_lines(sources, "customer_id")
        .filter(all_not_null(*part_keys) & (col("quantity") > 0))
        .groupBy(*part_keys, "customer_id", "order_number")
        .agg(F.sum("quantity").alias("units"))
        .groupBy(*part_keys, "customer_id")
        .agg(F.sum("units").alias("units"), count("*").alias("orders"))
    )
    part_totals = seller_totals.groupBy(*part_keys).agg(
        F.sum("units").alias("units"),
        F.sum("orders").alias("order_count"),
        count("*").alias("seller_count"),
    )
    brand_totals = seller_totals.groupBy("brand").agg(
        F.sum("units").alias("brand_units")
    )
    sort_order = [desc("units"), "product_id_stripped"]
    top_parts = top_n_per_key(
        part_totals, ["brand"], sort_order, per_brand, "part_rank"
    )
    return top_parts.join(brand_totals, "brand").select(
        "brand",
        "part_rank",
        "product_id_stripped",
        "units",
        "order_count",
        "seller_count",
        (col("units") / col("brand_units")).alias("brand_share"),
    )


def vehicle_cancellation_rates(spark: SparkSession, location: str) -> DataFrame:
    """Show per vehicle how often its orders are canceled, and how often over a fitment issue.

    A high `fitment_count` points to parts that the catalog wrongly lists for the vehicle.
    """
    sources = Sources(spark, location)
    canceled_for_fitment = bool_or(
        is_cancellation() & (normalized_reason() == FITMENT_REASON)
    )
    orders = get_placed_orders(
        sources["order_feed"], "customer_id", over_fitment=canceled_for_fitment
    )
    order_vehicles = (
        identified_lines(sources)
        .filter(col("car_make").isNotNull())
        .select("order_number", *VEHICLE_COLUMNS)
        .distinct()
    )
    return (
        join_on(order_vehicles, filter_real_sellers(orders, sources), ["order_number"])
        .groupBy(*VEHICLE_COLUMNS)
        .agg(*rate_aggregates(), count_if("over_fitment").alias("fitment_count"))
    )
