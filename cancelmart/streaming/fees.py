"""Streaming join of cancellation records with fee records from the order extras feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, floor, sequence, unix_date

from cancelmart.functions.feed import is_cancellation, is_platform_record
from cancelmart.functions.times import day_of
from cancelmart.operators.joins import join_on
from cancelmart.operators.ledger import (
    DAY_COLUMN,
    insert_if_absent,
    filter_since_first_day,
)
from cancelmart.plans.populations import filter_with_order_number
from cancelmart.sources import Sources
from cancelmart.sources.schemas import ORDER_FEES
from cancelmart.storage import Table, Warehouse
from cancelmart.streaming.job import StreamJob

# A fee record matches a cancellation if loaded at most LOOK_BACK before it or MAX_WAIT after it.
LOOK_BACK = timedelta(days=14)
MAX_WAIT = timedelta(days=2)

_CANCELLATION_COLUMNS = ("feed_id", "order_number", "updated_ts", "loaded_at")
_FEE_COLUMNS = ("extra_id", "order_number", *ORDER_FEES, "loaded_at")


def match_fees(cancellations: DataFrame, fees: DataFrame) -> DataFrame:
    """Join each cancellation to its order's fee records loaded within the match window.

    The join key is the order number plus a time bucket as wide as the window, so each cancellation
    is compared with only two buckets of fees, regardless of the length of the order's history.
    """
    earliest = col("loaded_at") - LOOK_BACK
    latest = col("loaded_at") + MAX_WAIT
    time_buckets = explode(sequence(_time_bucket(earliest), _time_bucket(latest)))
    bucketed_cancellations = cancellations.withColumn("period", time_buckets)
    bucketed_fees = fees.drop(DAY_COLUMN).withColumnRenamed(
        "loaded_at", "fee_loaded_at"
    )
    bucketed_fees = bucketed_fees.withColumn(
        "period", _time_bucket(col("fee_loaded_at"))
    )
    return (
        join_on(bucketed_cancellations, bucketed_fees, ["order_number", "period"])
        .filter(col("fee_loaded_at").between(earliest, latest))
        .select("feed_id", "extra_id", "order_number", "updated_ts", *ORDER_FEES)
    )


def _time_bucket(timestamp: Column) -> Column:
    return floor(unix_date(day_of(timestamp)) / (LOOK_BACK + MAX_WAIT).days)


class FeeMatchStream(StreamJob):
    """Joins each micro-batch's new records from either feed with recent records from the other.

    Spark's stream-stream outer join would not emit an unmatched cancellation until later loads
    advance the watermark, which never happens while a feed is paused. This job returns it
    immediately with null fees and replaces that row once matching fee records arrive.
    """

    name = "cancellation_fees"

    def rows(self) -> DataFrame:
        cancellations = (
            self.feed("order_feed")
            .filter(is_cancellation())
            .select(*_CANCELLATION_COLUMNS)
        )
        fees = (
            filter_with_order_number(self.feed("order_extras"))
            .filter(is_platform_record())
            .select(*_FEE_COLUMNS)
        )
        combined = cancellations.unionByName(fees, allowMissingColumns=True)
        return combined.withColumn(DAY_COLUMN, day_of("loaded_at"))

    def apply(self, batch: DataFrame, run_id: int) -> None:
        cancellation_ledger = self.side_table("cancellations")
        fee_ledger = self.side_table("records")
        new_cancellations = _register_new_records(
            batch, cancellation_ledger, run_id, *_CANCELLATION_COLUMNS
        )
        new_fees = _register_new_records(batch, fee_ledger, run_id, *_FEE_COLUMNS)

        recent_fees = filter_since_first_day(
            fee_ledger.read(), new_cancellations, col(DAY_COLUMN) - LOOK_BACK.days
        )
        matches = match_fees(new_cancellations, recent_fees)
        if run_id > 1:
            prior_cancellations = filter_since_first_day(
                cancellation_ledger.read(run_id - 1),
                new_fees,
                col(DAY_COLUMN) - MAX_WAIT.days,
            )
            matches = matches.unionByName(match_fees(prior_cancellations, new_fees))
        self.table.append(matches, run_id)

    def result(self) -> DataFrame:
        run_id = self.table.last_run()
        matches = self.table.read(run_id)
        cancellations = self.side_table("cancellations").read(run_id)
        unmatched = cancellations.join(
            matches.select("feed_id").distinct(), "feed_id", "left_anti"
        )
        return matches.unionByName(
            unmatched.drop("loaded_at", DAY_COLUMN), allowMissingColumns=True
        )


def _register_new_records(
    batch: DataFrame, ledger: Table, run_id: int, id_column: str, *columns: str
) -> DataFrame:
    records = batch.filter(col(id_column).isNotNull()).select(
        id_column, *columns, DAY_COLUMN
    )
    return insert_if_absent(records.distinct(), ledger, [id_column], run_id)


def stream_cancellation_fees(
    spark: SparkSession, location: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream both feeds' new files and return each cancellation record with its fee records.

    Calling again with the same `warehouse_dir` resumes the stream from its checkpoint.
    """
    return FeeMatchStream(
        Sources(spark, location), Warehouse(spark, warehouse_dir)
    ).catch_up()
