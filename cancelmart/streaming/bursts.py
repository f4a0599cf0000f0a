"""Detect bursts: sessions in which a seller cancels several orders in quick succession."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor, lag, lit, when

from cancelmart.functions.columns import all_not_null, is_true
from cancelmart.functions.feed import is_cancellation
from cancelmart.functions.times import EPOCH, day_of, timestamp_literal, seconds_between
from cancelmart.operators.joins import join_on
from cancelmart.operators.ledger import (
    DAY_COLUMN,
    insert_if_absent,
    filter_since_first_day,
)
from cancelmart.sources import Sources
from cancelmart.storage import Scratch, Warehouse
from cancelmart.streaming.job import StreamJob

SESSION_GAP = timedelta(minutes=30)
MAX_DELAY = timedelta(days=7)
MIN_ORDERS = 3


def sessionize(records_df: DataFrame) -> DataFrame:
    """Split each seller's deduplicated records into sessions wherever a gap exceeds SESSION_GAP.

    Records in the same short time bucket always share a session. The window therefore runs over a
    seller's non-empty buckets, whose count is bounded by the time range rather than record volume.
    """
    bucket_seconds = SESSION_GAP.total_seconds() // 2
    bucketed_df = records_df.withColumn(
        "slot",
        floor(seconds_between(timestamp_literal(EPOCH), "updated_ts") / bucket_seconds),
    )
    seller_window = Window.partitionBy("customer_id").orderBy("slot")
    is_same_session = is_true(
        col("first") <= lag("last").over(seller_window) + SESSION_GAP
    )
    session_starts_df = (
        bucketed_df.groupBy("customer_id", "slot")
        .agg(F.min("updated_ts").alias("first"), F.max("updated_ts").alias("last"))
        .withColumn("opens", when(~is_same_session, col("first")))
        .select(
            "customer_id",
            "slot",
            F.max("opens").over(seller_window).alias("burst_start"),
        )
    )
    return (
        join_on(bucketed_df, session_starts_df, ["customer_id", "slot"])
        .groupBy("customer_id", "burst_start")
        .agg(
            F.max("updated_ts").alias("burst_end"),
            count_distinct("order_number").alias("order_count"),
            count("*").alias("record_count"),
        )
    )


class BurstStream(StreamJob):
    """Incrementally maintains seller sessions; those with at least MIN_ORDERS orders are bursts.

    A late-arriving record can extend a session or merge two. Each batch therefore retracts the
    sessions it may affect (weight -1) and appends the recomputed ones (weight 1), without reading
    older sessions.
    """

    name = "cancellation_sittings"

    def rows(self) -> DataFrame:
        return (
            self.feed("order_feed")
            .filter(is_cancellation() & all_not_null("customer_id", "order_number"))
            .filter(col("loaded_at") <= col("updated_ts") + MAX_DELAY)
            .select("feed_id", "customer_id", "order_number", "updated_ts")
            .withColumn(DAY_COLUMN, day_of("updated_ts"))
        )

    def apply(self, batch_df: DataFrame, run: int) -> None:
        records_table = self.side_table("records")
        inserted_df = insert_if_absent(
            batch_df.distinct(), records_table, ["feed_id"], run
        )
        if not self.table.exists():
            self.table.append(_weighted(sessionize(inserted_df), 1), run)
            return

        cutoffs_df = inserted_df.select(
            "customer_id", (col("updated_ts") - SESSION_GAP).alias("since")
        )
        affected_df = _current_sessions(
            _filter_since_earliest(self.table.read(), "burst_end", cutoffs_df)
        )
        with Scratch(self.warehouse.spark) as scratch:
            affected_df = scratch.save(affected_df)
            cutoffs_df = cutoffs_df.unionByName(
                affected_df.selectExpr("customer_id", "burst_start AS since")
            )
            recomputed_df = sessionize(
                _filter_since_earliest(records_table.read(), "updated_ts", cutoffs_df)
            )
            self.table.append(
                _weighted(recomputed_df, 1).unionByName(_weighted(affected_df, -1)), run
            )

    def result(self) -> DataFrame:
        return _current_sessions(
            self.table.read().filter(col("order_count") >= MIN_ORDERS)
        )


def _weighted(sessions_df: DataFrame, weight: int) -> DataFrame:
    return sessions_df.withColumns(
        {DAY_COLUMN: day_of("burst_end"), "weight": lit(weight)}
    )


def _current_sessions(changelog_df: DataFrame) -> DataFrame:
    """Return the sessions with a positive net weight after retractions."""
    session_columns = changelog_df.drop(DAY_COLUMN, "weight").columns
    net_weights_df = changelog_df.groupBy(*session_columns).agg(
        F.sum("weight").alias("weight")
    )
    return net_weights_df.filter(col("weight") > 0).drop("weight")


def _filter_since_earliest(
    df: DataFrame, time_column: str, cutoffs_df: DataFrame
) -> DataFrame:
    """Keep rows with `time_column` at or after their seller's earliest `since` in `cutoffs_df`."""
    earliest_df = cutoffs_df.groupBy("customer_id").agg(F.min("since").alias("since"))
    recent_df = join_on(
        filter_since_first_day(df, cutoffs_df, day_of("since")),
        earliest_df,
        ["customer_id"],
    )
    return recent_df.filter(col(time_column) >= col("since")).drop("since")


def stream_cancellation_bursts(
    spark: SparkSession, location: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the feed's new files and return all cancellation bursts (e.g. after a stock-out).

    When called again with the same `warehouse_dir`, the stream resumes from its checkpoint.
    """
    return BurstStream(
        Sources(spark, location), Warehouse(spark, warehouse_dir)
    ).catch_up()
