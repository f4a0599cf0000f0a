"""Approximate aggregations that use fixed-size sketches to avoid shuffling every value."""

from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    create_map,
    date_format,
    explode,
    lit,
    percentile_approx,
    pmod,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from cancelmart.functions.feed import is_cancellation
from cancelmart.functions.times import day_of, month_of
from cancelmart.operators.joins import union_all
from cancelmart.plans.populations import canceled_orders
from cancelmart.sources import Sources
from cancelmart.storage import Warehouse

SKETCH_TABLE = "daily_cancellation_sketches"

# A theta sketch keeps the 2^14 smallest hashes, for a standard error of 0.8 percent. Unlike Spark's
# HyperLogLog sketches, it gives an estimate that does not depend on row order.
_SKETCH_LG_CONFIG_K = 14
_SKETCH_COLUMNS = {
    "order": "order_number",
    "seller": "customer_id",
    "address": "shipping_address_id",
}

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000

_KEY_BUCKETS = 1 << 14

MONITORED_KEYS = {
    "customer_id": "order_feed",
    "product_hash": "order_feed",
    "shipping_address_id": "order_feed",
    "product_id_stripped": "order_lines",
}


def build_daily_sketches(feed: DataFrame) -> DataFrame:
    """Build daily cancellation record counts and sketches of orders, sellers and addresses."""
    sketches = []
    for name, column in _SKETCH_COLUMNS.items():
        # Hash values first, since the sketch would otherwise skip empty strings as it does nulls.
        value_hash = when(col(column).isNotNull(), xxhash64(column))
        sketches.append(
            theta_sketch_agg(value_hash, _SKETCH_LG_CONFIG_K).alias(f"{name}_sketch")
        )
    by_day = feed.filter(is_cancellation()).groupBy(
        day_of("updated_ts").alias("cancel_date")
    )
    return by_day.agg(count("*").alias("row_count"), *sketches)


def estimate_distinct_counts(
    sketches: DataFrame, periods: Sequence[Column]
) -> DataFrame:
    """Merge the output of `build_daily_sketches` into distinct count estimates per period.

    Each expression in `periods` maps `cancel_date` to a period label.
    """
    labeled = sketches.withColumn("period_label", explode(array(*periods)))
    merged = {
        name: theta_union_agg(f"{name}_sketch", _SKETCH_LG_CONFIG_K)
        for name in _SKETCH_COLUMNS
    }
    return labeled.groupBy("period_label").agg(
        F.sum("row_count").alias("row_count"),
        *(
            theta_sketch_estimate(merged[name]).alias(f"{name}_estimate")
            for name in _SKETCH_COLUMNS
        ),
    )


def approx_distinct_cancellations(
    spark: SparkSession, location: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct orders, sellers and addresses per month and overall from daily sketches.

    The sketches are written to the warehouse, so `estimate_distinct_counts` can aggregate other
    periods without rescanning the feed.
    """
    table = Warehouse(spark, warehouse_dir).table(SKETCH_TABLE)
    table.replace(build_daily_sketches(Sources(spark, location)["order_feed"]))
    return estimate_distinct_counts(
        table.read(), [date_format("cancel_date", "yyyy-MM"), lit("all")]
    )


def approx_canceled_value_quantiles(
    spark: SparkSession, location: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of canceled order totals per month and currency.

    Each `amount` is an actual order total, with a rank error of at most 0.05 percent.
    """
    fractions = [percent / 100 for percent in percents]
    monthly_stats = (
        canceled_orders(Sources(spark, location))
        .filter(col("total_amount").isNotNull())
        .groupBy(month_of("updated_ts").alias("cancel_month"), "order_currency")
        .agg(
            count("*").alias("order_count"),
            lit(list(percents)).alias("pct"),
            percentile_approx("total_amount", fractions, _QUANTILE_ACCURACY).alias(
                "amount"
            ),
        )
    )
    quantiles = monthly_stats.withColumn(
        "quantile", explode(arrays_zip("pct", "amount"))
    )
    return quantiles.select(
        "cancel_month",
        "order_currency",
        "quantile.pct",
        "order_count",
        "quantile.amount",
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values that account for at least `min_share` of their column's non-null rows.

    The first pass counts all columns into a fixed number of hash buckets, of which at most
    1 / min_share per column can reach the threshold. The second pass counts only the values in
    those buckets, which avoids shuffling most of the long tail of keys.
    """
    column_map = create_map(
        *(expr for c in columns for expr in (lit(c), col(c).cast("string")))
    )
    values = (
        df.select(explode(column_map).alias("column_name", "key_value"))
        .filter(col("key_value").isNotNull())
        .withColumn("bucket", pmod(xxhash64("key_value"), _KEY_BUCKETS))
    )
    is_frequent = col("count") >= col("total_rows") * min_share
    total_rows = F.sum("count").over(Window.partitionBy("column_name"))
    buckets = (
        values.groupBy("column_name", "bucket")
        .count()
        .withColumn("total_rows", total_rows)
    )
    return (
        values.join(
            broadcast(buckets.filter(is_frequent).drop("count")),
            ["column_name", "bucket"],
        )
        .groupBy("column_name", "key_value", "total_rows")
        .count()
        .filter(is_frequent)
        .withColumnRenamed("count", "estimated_rows")
    )


def approx_dominant_keys(
    spark: SparkSession, location: str, min_share: float = 0.002
) -> DataFrame:
    """Find hot keys among sellers, storefronts, addresses and parts that could cause data skew.

    A value is reported if it accounts for at least `min_share` of its column's non-null rows.
    """
    sources = Sources(spark, location)
    return union_all(
        find_heavy_hitters(sources[table], [key for key, _ in entries], min_share)
        for table, entries in groupby(MONITORED_KEYS.items(), key=itemgetter(1))
    )
