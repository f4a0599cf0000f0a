"""Base order and line datasets, defined once to keep metrics consistent across jobs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when

from cancelmart.functions.feed import (
    export_sort_keys,
    is_cancellation,
    is_platform_record,
    loaded_between,
)
from cancelmart.operators.joins import (
    KeyBloomFilter,
    semi_join,
    join_on,
    never_broadcast,
)
from cancelmart.operators.ranking import first_per_key
from cancelmart.sources import Sources
from cancelmart.storage import materialize


def filter_with_order_number(df: DataFrame) -> DataFrame:
    """Return the records with a non-null order number."""
    return df.filter(col("order_number").isNotNull())


def load_range_predicate(
    feed: DataFrame, start: datetime | None, end: datetime | None
) -> Column:
    """Build a `loaded_between` predicate for the order feed that supports data skipping.

    Spark skips Parquet files using min/max statistics for numeric columns but not for
    TIMESTAMP_NTZ columns, so the matching `feed_id` range is looked up first.
    """
    in_load_range = loaded_between(start, end)
    min_id, max_id = (
        feed.filter(in_load_range).agg(F.min("feed_id"), F.max("feed_id")).first()
    )
    return in_load_range & col("feed_id").between(min_id, max_id)


def get_first_cancellations(feed: DataFrame) -> DataFrame:
    """Return each order's earliest exported cancellation. Null order numbers count as one order."""
    return first_per_key(
        feed.filter(is_cancellation()), ["order_number"], export_sort_keys("feed_id")
    )


def get_first_cancellations_per_period(
    feed: DataFrame, cutoffs: Sequence[datetime | None]
) -> DataFrame:
    """Return each order's first cancellation per load period, split at one or more `cutoffs`.

    The result includes each order's first cancellation as of any of the cutoffs.
    """
    later_cutoff_count = sum(
        loaded_between(None, cutoff).cast("int") for cutoff in cutoffs
    )
    cancellations = feed.filter(is_cancellation()).withColumn(
        "_period", later_cutoff_count
    )
    first_cancellations = first_per_key(
        cancellations, ["order_number", "_period"], export_sort_keys("feed_id")
    )
    return first_cancellations.drop("_period")


def get_first_extras(extras: DataFrame) -> DataFrame:
    """Return the earliest exported extended record per non-null order number, canceled or not."""
    platform_records = filter_with_order_number(extras).filter(is_platform_record())
    return first_per_key(
        platform_records, ["order_number"], export_sort_keys("extra_id")
    )


def canceled_orders(sources: Sources) -> DataFrame:
    """Return the first cancellation record for each non-null order number."""
    return get_first_cancellations(filter_with_order_number(sources["order_feed"]))


def real_sellers(sources: Sources) -> DataFrame:
    """Return the sellers explicitly flagged as non-test accounts. Null flags are excluded."""
    return sources["sellers"].filter(col("is_test_account") == 0)


def filter_real_sellers(orders: DataFrame, sources: Sources) -> DataFrame:
    """Return the rows of `orders` whose `customer_id` matches a non-test seller."""
    sellers = real_sellers(sources).withColumnRenamed("id", "customer_id")
    return semi_join(orders, sellers, ["customer_id"])


def get_reportable_canceled_orders(sources: Sources) -> DataFrame:
    """Return the canceled orders included in business reports: those of non-test sellers."""
    return filter_real_sellers(canceled_orders(sources), sources)


def identified_lines(sources: Sources) -> DataFrame:
    """Return the order lines with a non-null id, including duplicates."""
    return sources["order_lines"].filter(col("id").isNotNull())


def prefilter_sources(
    orders: DataFrame, sources: Sources, *table_names: str
) -> Sources:
    """Prefilter the named sources with a Bloom filter before joining to materialized `orders`."""
    bloom_filter = KeyBloomFilter(orders.select("order_number"))
    return sources.with_tables(
        **{name: bloom_filter.candidates(sources[name]) for name in table_names}
    )


def join_order_lines(
    orders: DataFrame, sources: Sources, *line_columns: str
) -> DataFrame:
    """Join distinct, materialized `orders` to their lines with a non-null id.

    Lines are deduplicated on `line_columns`, or on all columns if none are given. This happens
    after the join, so the lines of other orders are shuffled at most once.
    """
    lines = identified_lines(prefilter_sources(orders, sources, "order_lines"))
    if line_columns:
        lines = lines.select("order_number", *line_columns)
    return join_on(lines, never_broadcast(orders), ["order_number"]).distinct()


def get_reportable_canceled_lines(sources: Sources, *order_columns: str) -> DataFrame:
    """Return the distinct lines of reportable canceled orders, with the given `order_columns`."""
    orders = get_reportable_canceled_orders(sources).select(
        "order_number", *order_columns
    )
    return join_order_lines(materialize(orders), sources)


def get_placed_orders(
    feed: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """Return one row per platform order with a non-null order number, canceled or not.

    This is the denominator of cancellation rates. `columns` come from the order's first record, so
    they describe it as it was placed. `canceled` and `canceled_ts` indicate whether and when it was
    first canceled. `aggregates` are computed over all its records.
    """
    return (
        filter_with_order_number(feed)
        .filter(is_platform_record())
        .groupBy("order_number")
        .agg(
            F.min(when(is_cancellation(), col("updated_ts"))).alias("canceled_ts"),
            *(min_by(name, "feed_id").alias(name) for name in columns),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .withColumn("canceled", col("canceled_ts").isNotNull())
    )
