"""Cancellation counts per hour of event time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from cancelmart.functions.feed import is_cancellation
from cancelmart.functions.times import day_of, hour_of
from cancelmart.operators.ledger import DAY_COLUMN, insert_if_absent, sum_increments
from cancelmart.sources import Sources
from cancelmart.storage import Warehouse
from cancelmart.streaming.job import StreamJob

LATE_AFTER = timedelta(hours=48)

_WINDOW_KEYS = ("window_start", "order_currency")
_COUNTERS = ("record_count", "order_count", "late_count")


class HourlyCancellationStream(StreamJob):
    """Counts distinct records and orders per hour and currency, counting late records separately.

    A watermark would drop late records instead of counting them, and would make lateness depend on
    batch boundaries. Instead, lateness is based on each record's event and load timestamps, and a
    ledger of the items seen by each counter keeps the distinct counts exact.
    """

    name = "hourly_cancellations"

    def rows(self) -> DataFrame:
        """Explode each record into counter items: its feed id and, if on time, its order number."""
        is_late = col("loaded_at") > col("updated_ts") + LATE_AFTER
        record_item = struct(
            when(is_late, "late_count").otherwise("record_count").alias("counter"),
            col("feed_id").cast("string").alias("item"),
            day_of("loaded_at").alias(DAY_COLUMN),
        )
        order_item = struct(
            lit("order_count").alias("counter"),
            when(~is_late, col("order_number")).alias("item"),
            day_of("updated_ts").alias(DAY_COLUMN),
        )
        return (
            self.feed("order_feed")
            .filter(is_cancellation())
            .withColumn("window_start", hour_of("updated_ts"))
            .select(*_WINDOW_KEYS, inline(array(record_item, order_item)))
            .filter(col("item").isNotNull())
        )

    def apply(self, batch: DataFrame, run_id: int) -> None:
        ledger = self.side_table("counted")
        new_items = insert_if_absent(
            batch.distinct(), ledger, [*_WINDOW_KEYS, "counter", "item"], run_id
        )
        increments = new_items.groupBy(*_WINDOW_KEYS).agg(
            *(count_if(col("counter") == name).alias(name) for name in _COUNTERS)
        )
        self.table.append(increments, run_id)

    def result(self) -> DataFrame:
        return sum_increments(self.table, _WINDOW_KEYS)


def stream_hourly_cancellations(
    spark: SparkSession, location: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the feed's new files and return the cancellation counts per hour and currency.

    Calling again with the same `warehouse_dir` resumes the stream from its checkpoint.
    """
    job = HourlyCancellationStream(
        Sources(spark, location), Warehouse(spark, warehouse_dir)
    )
    return job.catch_up()
