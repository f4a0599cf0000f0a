"""Order status history before and after cancellation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from cancelmart.functions.columns import all_not_null, is_true
from cancelmart.functions.feed import ACTIVE_STATUSES, CANCELED, has_canceled_status
from cancelmart.operators.joins import join_on
from cancelmart.operators.ordered import (
    OrderedGroups,
    next_non_null,
    group_sum,
    previous_non_null,
    sum_before,
)
from cancelmart.plans.populations import canceled_orders, prefilter_sources
from cancelmart.sources import Sources
from cancelmart.storage import materialize


def build_status_periods(feed: DataFrame) -> DataFrame:
    """Return one row per contiguous status period of each order; the last period is open-ended."""
    valid_rows = feed.filter(all_not_null("order_number", "order_status", "updated_ts"))
    records = valid_rows.select(
        "order_number", "updated_ts", "feed_id", "order_status"
    ).distinct()

    timeline = OrderedGroups(["order_number"], ["updated_ts", "feed_id"])
    indexed = timeline.scan(
        timeline.split(records, sized_by=valid_rows).withColumn("one", lit(1)),
        previous_status=previous_non_null("order_status"),
        position=sum_before("one"),
        order_records=group_sum("one"),
    )
    status_changes = indexed.filter(
        ~col("order_status").eqNullSafe(col("previous_status"))
    )
    periods = timeline.scan(
        status_changes,
        earlier_periods=sum_before("one"),
        valid_to=next_non_null("updated_ts"),
        next_position=next_non_null("position"),
    )
    return periods.select(
        "order_number",
        (col("earlier_periods") + 1).cast("int").alias("period_number"),
        "order_status",
        "previous_status",
        col("updated_ts").alias("valid_from"),
        "valid_to",
        (coalesce("next_position", "order_records") - col("position")).alias(
            "record_count"
        ),
    )


def order_status_history(spark: SparkSession, location: str) -> DataFrame:
    """Convert the change feed into numbered status periods per order, without gaps or overlaps.

    The periods show an order's status before cancellation and how long that status lasted.
    """
    return build_status_periods(Sources(spark, location)["order_feed"])


def reinstated_orders(spark: SparkSession, location: str) -> DataFrame:
    """Find canceled orders that were later reinstated, which the fact table does not reflect.

    Each row has the order's first reinstatement and whether it was canceled again afterward.
    """
    sources = Sources(spark, location)
    canceled = materialize(
        canceled_orders(sources).selectExpr(
            "order_number", "updated_ts AS canceled_ts", "total_amount"
        )
    )
    changes = (
        prefilter_sources(canceled, sources, "order_feed")["order_feed"]
        .filter(col("order_status").isin(CANCELED, *ACTIVE_STATUSES))
        .select("order_number", "updated_ts", "feed_id", "order_status")
        .distinct()
    )
    change_struct = struct("updated_ts", "feed_id", "order_status")
    canceled_again = is_true(col("last_canceled_ts") > col("revival.updated_ts"))
    return (
        join_on(changes, canceled, ["order_number"])
        .filter(col("updated_ts") > col("canceled_ts"))
        .groupBy(*canceled.columns)
        .agg(
            F.min(when(~has_canceled_status(), change_struct)).alias("revival"),
            F.max(when(has_canceled_status(), col("updated_ts"))).alias(
                "last_canceled_ts"
            ),
        )
        .filter(col("revival").isNotNull())
        .select(
            *canceled.columns,
            col("revival.updated_ts").alias("revived_ts"),
            col("revival.order_status").alias("revived_status"),
            canceled_again.alias("canceled_again"),
        )
    )
