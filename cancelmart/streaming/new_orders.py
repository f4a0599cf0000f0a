"""Streaming jobs that process each newly canceled order exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from cancelmart.functions.columns import sum_counts
from cancelmart.functions.feed import (
    PARTITION_COLUMNS,
    export_sort_keys,
    is_cancellation,
)
from cancelmart.operators.ledger import insert_if_absent, sum_increments
from cancelmart.operators.ranking import first_per_key
from cancelmart.plans.populations import (
    join_order_lines,
    filter_with_order_number,
    filter_real_sellers,
)
from cancelmart.sources import Sources
from cancelmart.storage import Warehouse
from cancelmart.streaming.job import StreamJob

_OUTPUT_COLUMNS = (
    "order_number",
    "feed_id",
    "customer_id",
    "placed_ts",
    "updated_ts",
    "cancel_reason",
    "order_currency",
    "total_amount",
    "loaded_at",
)
_PART_KEY = ("brand", "product_id_stripped")


class CanceledOrderStream(StreamJob):
    """Stores one row per canceled order, taken from the earliest load that contains it.

    A load must not be split across micro-batches. Cancellations without an order number are written
    to the `canceled_order_stream_rejects` table.
    """

    name = "canceled_order_stream"

    def rows(self) -> DataFrame:
        cancellations = self.feed("order_feed").filter(is_cancellation())
        return cancellations.select(*_OUTPUT_COLUMNS, *PARTITION_COLUMNS)

    def apply(self, batch: DataFrame, run_id: int) -> None:
        rejects = batch.filter(col("order_number").isNull())
        self.side_table("rejects").append(rejects.distinct(), run_id)

        sort_keys = ["loaded_at", *export_sort_keys("feed_id")]
        orders = first_per_key(
            filter_with_order_number(batch), ["order_number"], sort_keys
        )
        insert_if_absent(
            orders.select(*_OUTPUT_COLUMNS), self.table, ["order_number"], run_id
        )


class PartTotalStream(StreamJob):
    """Maintains running totals per part, counting each real seller's canceled orders once."""

    name = "canceled_part_totals"

    def rows(self) -> DataFrame:
        cancellations = filter_with_order_number(self.feed("order_feed")).filter(
            is_cancellation()
        )
        return cancellations.select("order_number", "customer_id")

    def apply(self, batch: DataFrame, run_id: int) -> None:
        lookups = self.sources.reopened()
        orders = (
            filter_real_sellers(batch.distinct(), lookups)
            .select("order_number")
            .distinct()
        )
        new_orders = insert_if_absent(
            orders, self.side_table("orders"), ["order_number"], run_id
        )
        increments = (
            join_order_lines(new_orders, lookups)
            .groupBy(*_PART_KEY)
            .agg(
                count_distinct("order_number").alias("order_count"),
                count("*").alias("line_count"),
                sum_counts("quantity").alias("units"),
            )
        )
        self.table.append(increments, run_id)

    def result(self) -> DataFrame:
        return sum_increments(self.table, _PART_KEY)


def stream_canceled_orders(
    spark: SparkSession, location: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the feed's new files through the insert-only load and return all stored orders.

    Calling again with the same `warehouse_dir` resumes the stream from its checkpoint.
    """
    return CanceledOrderStream(
        Sources(spark, location), Warehouse(spark, warehouse_dir)
    ).catch_up()


def stream_canceled_part_totals(
    spark: SparkSession, location: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the feed's new files and return the canceled orders, lines and units per part.

    Calling again with the same `warehouse_dir` resumes the stream from its checkpoint.
    """
    return PartTotalStream(
        Sources(spark, location), Warehouse(spark, warehouse_dir)
    ).catch_up()
