"""Compact the small files left by insert-only loads into monthly partitions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    lit,
    pmod,
    xxhash64,
)

from cancelmart.functions.money import sum_amounts
from cancelmart.functions.times import month_of
from cancelmart.operators.joins import union_all
from cancelmart.periods import MONTHLY_CUTOFFS
from cancelmart.plans.orders import ORDER_TABLE, load_orders
from cancelmart.sources import Sources
from cancelmart.storage import Table, Warehouse, files

TARGET_FILE_BYTES = 128 << 20


def compact_orders(
    table: Table, file_bytes: int = TARGET_FILE_BYTES, run: int | None = None
) -> None:
    """Rewrite the order table, partitioned by cancellation month, in files of about `file_bytes`.

    Compaction is a regular run: no rows change, and readers see the old files until it commits.
    Large partitions are written in parallel, with one task per file.
    """
    orders = table.read()
    month = month_of("updated_ts")
    if not (row_count := orders.count()):
        table.replace(orders, run)
        return
    folders = [f"{table.root}/{name}" for name in table.receipt().folders]
    total_bytes = sum(files.size(table.spark, folder) for folder in folders)
    files_per_row = total_bytes / row_count / file_bytes
    files_per_month = orders.groupBy(month.alias("month")).agg(
        ceil(count("*") * files_per_row).alias("n")
    )
    repartitioned = orders.join(
        broadcast(files_per_month), month == col("month")
    ).repartition("month", pmod(xxhash64("order_number"), col("n")))
    table.finish(
        table.write_partitions(repartitioned.select(*orders.columns), month), run
    )


def summarize_monthly_files(orders: DataFrame) -> DataFrame:
    """Return control totals and file counts for the stored orders, per month."""
    return orders.groupBy(month_of("updated_ts").alias("cancel_month")).agg(
        count("*").alias("row_count"),
        count_distinct("order_number").alias("order_count"),
        sum_amounts("total_amount").alias("total_amount_sum"),
        count_distinct("_metadata.file_path").alias("file_count"),
    )


def order_table_compaction(
    spark: SparkSession,
    location: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[datetime] = MONTHLY_CUTOFFS,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Load orders once per cutoff, compact, load the rest, and return control totals per stage.

    The stages are `before`, `compacted` and `loaded`. The first two differ only in `file_count`.
    """
    sources = Sources(spark, location)
    table = Warehouse(spark, warehouse_dir).table(ORDER_TABLE)
    for cutoff in cutoffs:
        load_orders(sources.as_of(cutoff), table)
    stages = {"before": table.read()}
    compact_orders(table, file_bytes)
    stages["compacted"] = table.read()
    load_orders(sources, table)
    stages["loaded"] = table.read()
    return union_all(
        summarize_monthly_files(orders).select(lit(name).alias("stage"), "*")
        for name, orders in stages.items()
    )
