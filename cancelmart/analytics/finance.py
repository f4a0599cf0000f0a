"""Lost margin, discount funding and shipping allocation for canceled orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, when

from cancelmart.functions.columns import all_not_null, sum_counts
from cancelmart.functions.money import TOTAL_TYPE, line_value, sum_amounts, zero_if_null
from cancelmart.functions.times import month_of
from cancelmart.operators.allocation import allocate
from cancelmart.operators.joins import join_on
from cancelmart.plans.populations import (
    canceled_orders,
    identified_lines,
    join_order_lines,
    filter_with_order_number,
    get_reportable_canceled_lines,
    get_reportable_canceled_orders,
)
from cancelmart.sources import Sources
from cancelmart.sources.schemas import ITEM_DISCOUNTS, SHIPPING_DISCOUNTS
from cancelmart.storage import materialize


def get_lowest_costs(sources: Sources) -> DataFrame:
    """Return the lowest positive catalog `cost` per part, brand and country."""
    return (
        sources["part_costs"]
        .filter(col("cost") > 0)
        .groupBy(
            col("part_number_stripped").alias("product_id_stripped"), "brand", "country"
        )
        .agg(F.min("cost").alias("cost"))
    )


def _get_storefront_countries(sources: Sources) -> DataFrame:
    storefronts = sources["storefronts"].select(
        col("hash").alias("product_hash"), "customer_id"
    )
    seller_countries = sources["sellers"].select(
        col("id").alias("customer_id"), col("country_code").alias("country")
    )
    joined = join_on(
        storefronts.distinct(), seller_countries.distinct(), ["customer_id"]
    )
    return joined.select("product_hash", "country").distinct()


def lost_margin_by_brand(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the dealer margin lost to cancellations per currency and brand.

    The fact table defaults unknown costs to 0.00, which would count the full price as margin, so
    those lines are reported separately in `uncosted_value`. If several costs match, the lowest is
    used.
    """
    sources = Sources(spark, location)
    part_keys = ["product_id_stripped", "brand"]
    sales = (
        get_reportable_canceled_lines(sources, "order_currency", "product_hash")
        .filter(all_not_null("price", "quantity"))
        .groupBy("order_currency", "product_hash", *part_keys)
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(line_value()).alias("value"),
        )
    )
    sales_with_country = join_on(
        sales, _get_storefront_countries(sources), ["product_hash"], "left"
    )
    sales_with_cost = (
        join_on(
            sales_with_country,
            get_lowest_costs(sources),
            [*part_keys, "country"],
            "left",
        )
        .groupBy(*sales.columns)
        .agg(F.min("cost").alias("cost"))
    )
    has_cost = col("cost").isNotNull()
    return sales_with_cost.groupBy("order_currency", "brand").agg(
        F.sum("lines").alias("line_count"),
        sum_counts(when(has_cost, col("lines"))).alias("costed_lines"),
        sum_amounts(col("value") - col("cost") * col("units")).alias("lost_margin"),
        sum_amounts(when(~has_cost, col("value"))).alias("uncosted_value"),
    )


def _get_max_per_key(
    df: DataFrame, keys: Sequence[str], amount_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate discount rows by taking the maximum of each amount column per key."""
    with_discount = df.filter(coalesce(*amount_cols).isNotNull())
    return with_discount.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in amount_cols)
    )


def promotion_funding_summary(spark: SparkSession, location: str) -> DataFrame:
    """Sum discounts on canceled orders by type and funding source, per month and currency.

    Shipping discounts are counted once per order, whereas the fact table repeats them per item.
    """
    sources = Sources(spark, location)
    item_keys = ["order_number", "id", "product_id_stripped"]
    shipping_discounts = _get_max_per_key(
        sources["order_checkouts"], ["order_number"], SHIPPING_DISCOUNTS
    )
    item_discounts = _get_max_per_key(
        sources["line_discounts"], item_keys, ITEM_DISCOUNTS
    )
    item_discount_totals = (
        item_discounts.join(
            sources["order_lines"].select(*item_keys).distinct(), item_keys, "left_semi"
        )
        .groupBy("order_number")
        .agg(
            F.max(greatest(*ITEM_DISCOUNTS)).alias("best_item_discount"),
            *(F.sum(name).alias(name) for name in ITEM_DISCOUNTS),
        )
    )
    has_discount = greatest(*SHIPPING_DISCOUNTS, "best_item_discount") > 0
    return (
        get_reportable_canceled_orders(sources)
        .join(shipping_discounts, "order_number", "left")
        .join(item_discount_totals, "order_number", "left")
        .groupBy(month_of("updated_ts").alias("cancel_month"), "order_currency")
        .agg(
            count("*").alias("order_count"),
            count_if(has_discount).alias("promoted_orders"),
            *(
                sum_amounts(name).alias(name.removesuffix("_discount_amount"))
                for name in (*SHIPPING_DISCOUNTS, *ITEM_DISCOUNTS)
            ),
        )
    )


def shipping_amount_allocation(spark: SparkSession, location: str) -> DataFrame:
    """Prorate each canceled order's shipping charge across its items by value, exact to the cent.

    Unlike the fact table's shipping amount, `allocated_shipping` is additive across items. An
    item's `weight` is its maximum price times quantity among lines where both are positive.
    """
    sources = Sources(spark, location)
    orders = canceled_orders(sources).select("order_number", "shipping_amount")
    valid_line_value = when((col("price") > 0) & (col("quantity") > 0), line_value())
    items = (
        join_order_lines(materialize(orders), sources, "id", "price", "quantity")
        .groupBy(*orders.columns, col("id").alias("item_id"))
        .agg(zero_if_null(F.max(valid_line_value)).cast(TOTAL_TYPE).alias("weight"))
    )
    return allocate(
        items,
        group="order_number",
        member="item_id",
        amount="shipping_amount",
        weight="weight",
        share="allocated_shipping",
        sized_by=filter_with_order_number(identified_lines(sources)),
    ).drop("shipping_amount")
