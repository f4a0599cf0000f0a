"""Land the order feed, partitioned by export year, month and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit
from pyspark.sql.types import StructType

from cancelmart.functions.columns import is_true
from cancelmart.functions.feed import PARTITION_COLUMNS, partition_ordinal
from cancelmart.sources import Sources
from cancelmart.sources.schemas import TEXT
from cancelmart.storage import Table, Warehouse

LANDED_TABLE = "landed_order_feed"


def land_feed(feed: DataFrame, table: Table) -> None:
    """Overwrite `table` with the partitioned feed. An empty partition value becomes null.

    Rebalancing writes a small export to one file and splits a large one across several writers. The
    table is read back with the schema it was written with, so '03' and '3' remain distinct.
    """
    rebalanced = (
        _move_string_columns_last(feed)
        .hint("rebalance", *PARTITION_COLUMNS)
        .to(feed.schema)
    )
    table.replace(rebalanced, partition_by=PARTITION_COLUMNS)


def _move_string_columns_last(feed: DataFrame) -> DataFrame:
    """Put numeric and timestamp columns first, then partition columns, then other string columns.

    A shuffled row stores an offset for each decimal and string, and a variable-length string shifts
    all later offsets. Offsets before such strings are the same in every row and compress well.
    """
    fields = sorted(
        feed.schema,
        key=lambda field: (field.dataType == TEXT, field.name not in PARTITION_COLUMNS),
    )
    return feed.to(StructType(fields))


def summarize_partitions(feed: DataFrame) -> DataFrame:
    """Return each export partition's ordinal, zero-padded flag and row, record and order counts."""
    per_record = feed.groupBy(*PARTITION_COLUMNS, "order_number", "feed_id").count()
    per_order = per_record.groupBy(*PARTITION_COLUMNS, "order_number").agg(
        F.sum("count").alias("rows"), count("*").alias("records")
    )
    partitions = per_order.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("rows").alias("row_count"),
        F.sum("records").alias("record_count"),
        count("order_number").alias("order_count"),
    )
    year, month, day = PARTITION_COLUMNS
    path = concat(year, lit("/"), month, lit("/"), day)
    return partitions.select(
        *PARTITION_COLUMNS,
        partition_ordinal().alias("partition_ordinal"),
        is_true(path.rlike(r"\A[0-9]{4}/[0-9]{2}/[0-9]{2}\z")).alias("well_formed"),
        "row_count",
        "record_count",
        "order_count",
    )


def feed_partition_landing(
    spark: SparkSession, location: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the order feed to a partitioned table, then read it back and summarize its partitions.

    The summary shows malformed and unpadded exports, which sort incorrectly in the order load.
    """
    table = Warehouse(spark, warehouse_dir).table(LANDED_TABLE)
    land_feed(Sources(spark, location)["order_feed"], table)
    return summarize_partitions(table.read())
