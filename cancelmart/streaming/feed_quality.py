"""Streaming data quality metrics for the order feed, per load date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    shiftright,
    when,
)

from cancelmart.functions.columns import all_not_null, any_of
from cancelmart.functions.feed import partition_ordinal
from cancelmart.functions.times import day_of
from cancelmart.operators.ledger import DAY_COLUMN
from cancelmart.quality.checks import valid_amounts
from cancelmart.quality.verdict import ERROR, PASS, WARN
from cancelmart.sources import Sources
from cancelmart.sources.schemas import ORDER_AMOUNTS
from cancelmart.storage import Warehouse
from cancelmart.streaming.job import StreamJob


def _failure_conditions() -> dict[str, Column]:
    return {
        "null_key_rows": ~all_not_null("order_number", "customer_id"),
        "null_time_rows": ~all_not_null("placed_ts", "updated_ts"),
        "bad_amount_rows": any_of(
            check.fails() for check in valid_amounts(*ORDER_AMOUNTS)
        ),
        "bad_partition_rows": partition_ordinal().isNull(),
    }


def _status() -> Column:
    return (
        when(greatest("null_key_rows", "bad_amount_rows") > 0, ERROR)
        .when(
            greatest("repeated_rows", "null_time_rows", "bad_partition_rows") > 0, WARN
        )
        .otherwise(PASS)
    )


class FeedQualityStream(StreamJob):
    """Counts invalid and duplicate rows per load date, updating the date's status in each batch."""

    name = "feed_quality"

    def rows(self) -> DataFrame:
        failure_flags = (
            condition.alias(name) for name, condition in _failure_conditions().items()
        )
        return self.feed("order_feed").select(
            day_of("loaded_at").alias(DAY_COLUMN), "feed_id", *failure_flags
        )

    def apply(self, batch_df: DataFrame, run: int) -> None:
        """Append batch counts per date and block of 64 record IDs, then recompute affected dates.

        A bitmap per block tracks the IDs seen, so duplicates are counted exactly however late they
        arrive. Unlike dropDuplicates, this merges them before the shuffle and needs no watermark.
        """
        blocks_table = self.side_table("block_counts")
        block_counts_df = batch_df.groupBy(
            DAY_COLUMN, shiftright("feed_id", 6).alias("block")
        ).agg(
            bit_or(expr("shiftleft(1L, CAST(feed_id & 63 AS INT))")).alias("seen"),
            count("*").alias("row_count"),
            *(count_if(name).alias(name) for name in _failure_conditions()),
        )
        blocks_table.append(block_counts_df, run)

        affected_dates = [
            day
            for (day,) in blocks_table.read_added(run)
            .select(DAY_COLUMN)
            .distinct()
            .collect()
        ]
        row_count, *failure_counts = (
            F.sum(name).alias(name) for name in ("row_count", *_failure_conditions())
        )
        duplicate_count = F.sum(col("row_count") - bit_count("seen")).alias(
            "repeated_rows"
        )
        daily_df = (
            blocks_table.read()
            .filter(col(DAY_COLUMN).isin(affected_dates))
            .groupBy(DAY_COLUMN, "block")
            .agg(bit_or("seen").alias("seen"), row_count, *failure_counts)
            .groupBy(col(DAY_COLUMN).alias("load_date"))
            .agg(row_count, duplicate_count, *failure_counts)
            .withColumn("status", _status())
        )
        if self.table.exists():
            daily_df = daily_df.unionByName(
                self.table.read().filter(~col("load_date").isin(affected_dates))
            )
        self.table.replace(daily_df, run)


def stream_feed_quality(
    spark: SparkSession, location: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the feed's new files and return the failure counts and status for each load date.

    When called again with the same `warehouse_dir`, the stream resumes from its checkpoint.
    """
    return FeedQualityStream(
        Sources(spark, location), Warehouse(spark, warehouse_dir)
    ).catch_up()
