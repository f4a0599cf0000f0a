"""Audits of the load from the feeds into the order table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    element_at,
    get,
    max_by,
    min_by,
    struct,
    transform,
    when,
)

from cancelmart.functions.columns import all_not_null, is_true
from cancelmart.functions.feed import (
    SOURCE_COLUMNS,
    export_sort_struct,
    has_canceled_status,
    is_cancellation,
    is_platform_record,
    loaded_between,
    has_non_back_office_source,
    padded_partitions,
    partition_ordinal,
)
from cancelmart.operators.joins import with_group_totals
from cancelmart.periods import REPLAY_CUTOFFS
from cancelmart.plans.populations import canceled_orders, filter_with_order_number
from cancelmart.sources import Sources
from cancelmart.sources.schemas import ORDER_FEES
from cancelmart.storage import materialize


def feed_row_disposition(spark: SparkSession, location: str) -> DataFrame:
    """Report whether the order load keeps each feed record and, if not, which rule drops it.

    This explains why an order is missing from the order table. A valid cancellation is 'superseded'
    if an earlier one for the same order was kept. `copies` counts the deliveries of the record.
    """
    feed = Sources(spark, location)["order_feed"]
    drop_reason = (
        when(~is_true(has_canceled_status()), "not_canceled")
        .when(~all_not_null("placed_ts", "updated_ts"), "missing_time")
        .when(~is_true(has_non_back_office_source()), "erp_source")
    )
    record_keys = ["feed_id", "order_number", "partition_ordinal"]
    feed = feed.withColumn("partition_ordinal", partition_ordinal())
    copy_count = count("*").alias("copies")
    dropped = (
        feed.filter(drop_reason.isNotNull())
        .groupBy(*record_keys, drop_reason.alias("disposition"))
        .agg(copy_count)
    )
    candidates = materialize(
        feed.filter(is_cancellation())
        .groupBy(*record_keys, export_sort_struct("feed_id").alias("position"))
        .agg(copy_count)
    )
    ranked = with_group_totals(
        candidates, ["order_number"], first=F.min("position")["feed_id"]
    )
    disposition = when(col("feed_id") == col("first"), "kept").otherwise("superseded")
    columns = ["feed_id", "order_number", "copies", "partition_ordinal"]
    return ranked.select(*columns, disposition.alias("disposition")).unionByName(
        dropped
    )


def source_exclusion_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count canceled records and orders per source pair, and flag the pairs that are loaded.

    The back-office filter also drops records with unknown sources, and keeps those that only
    started or only ended in a back office. This shows how many records each case affects.
    """
    canceled = Sources(spark, location)["order_feed"].filter(has_canceled_status())
    per_order = canceled.groupBy(*SOURCE_COLUMNS, "order_number").agg(
        count_distinct("feed_id").alias("records")
    )
    return per_order.groupBy(*SOURCE_COLUMNS).agg(
        is_true(has_non_back_office_source()).alias("is_loaded"),
        F.sum("records").alias("record_count"),
        count("order_number").alias("order_count"),
    )


def unpadded_partition_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find orders where an unpadded partition caused the wrong cancellation record to be selected.

    The partition 2024/3/5 is parsed as 202435, so it sorts before every zero-padded partition.
    """
    records = filter_with_order_number(Sources(spark, location)["order_feed"]).filter(
        is_cancellation()
    )
    return (
        records.withColumn("kept", export_sort_struct("feed_id"))
        .withColumns(padded_partitions())
        .groupBy("order_number")
        .agg(
            F.min("kept").alias("kept"),
            F.min(export_sort_struct("feed_id")).alias("earliest"),
        )
        .filter(col("kept.feed_id") != col("earliest.feed_id"))
        .selectExpr(
            "order_number",
            "kept.feed_id AS kept_feed_id",
            "kept.updated_ts AS kept_updated_ts",
            "earliest.feed_id AS earliest_feed_id",
            "earliest.updated_ts AS earliest_updated_ts",
        )
    )


def fee_revision_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find canceled orders whose fees were revised after the first record, which the load keeps."""
    sources = Sources(spark, location)
    fees = struct(*ORDER_FEES)
    revised = (
        filter_with_order_number(sources["order_extras"])
        .filter(is_platform_record())
        .groupBy("order_number")
        .agg(
            min_by(fees, export_sort_struct("extra_id")).alias("kept"),
            max_by(fees, struct("updated_ts", "extra_id")).alias("latest"),
            F.max("updated_ts").alias("revised_ts"),
        )
        .filter(col("kept") != col("latest"))
    )
    return revised.join(canceled_orders(sources), "order_number").selectExpr(
        "order_number",
        "updated_ts AS canceled_ts",
        "revised_ts",
        *(
            f"{side}.{fee} AS {side}_{fee}"
            for fee in ORDER_FEES
            for side in ("kept", "latest")
        ),
    )


def incremental_drift_audit(
    spark: SparkSession,
    location: str,
    cutoffs: Sequence[datetime | None] = REPLAY_CUTOFFS,
) -> DataFrame:
    """Find orders that differ between insert-only loads at `cutoffs` and a full rebuild.

    Drift occurs when an earlier record or a fee arrives after the order was stored. Each feed is
    read once for all runs.
    """
    sources = Sources(spark, location)
    cutoff_filters = [loaded_between(None, cutoff) for cutoff in (*cutoffs, None)]
    orders = _get_earliest_record_ids(
        sources["order_feed"].filter(is_cancellation()), "feed_id", cutoff_filters
    )
    fees = _get_earliest_record_ids(
        sources["order_extras"].filter(is_platform_record()), "extra_id", cutoff_filters
    )

    run_number = array_position(transform("feed_ids", lambda x: x.isNotNull()), True)
    run_number = run_number.cast("int")
    comparison = orders.join(fees, "order_number", "left").select(
        "order_number",
        run_number.alias("run_number"),
        get("feed_ids", run_number - 1).alias("stored_feed_id"),
        element_at("feed_ids", -1).alias("rebuilt_feed_id"),
        get("extra_ids", run_number - 1).alias("stored_extra_id"),
        element_at("extra_ids", -1).alias("rebuilt_extra_id"),
    )
    order_differs = col("stored_feed_id") != col("rebuilt_feed_id")
    fee_differs = ~col("stored_extra_id").eqNullSafe(col("rebuilt_extra_id"))
    drift = (
        when(order_differs & fee_differs, "both")
        .when(order_differs, "order_row")
        .otherwise("fee_row")
    )
    return comparison.filter(order_differs | fee_differs).withColumn("drift", drift)


def _get_earliest_record_ids(
    df: DataFrame, id_column: str, filters: Sequence[Column]
) -> DataFrame:
    """Return an array per order with the ID of the earliest exported record for each filter."""
    keyed = filter_with_order_number(df).withColumn(
        "key", export_sort_struct(id_column)
    )
    earliest_ids = (
        F.min(when(condition, col("key")))[id_column] for condition in filters
    )
    return keyed.groupBy("order_number").agg(
        array(*earliest_ids).alias(f"{id_column}s")
    )
