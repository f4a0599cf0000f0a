"""The order table: one row per canceled order, loaded insert-only."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit

from cancelmart.periods import PREVIOUS_CUTOFF, REPLAY_CUTOFFS
from cancelmart.plans.populations import get_first_cancellations, get_first_extras
from cancelmart.quality.partitions import (
    check_partitions,
    find_invalid_partition_records,
)
from cancelmart.quality.verdict import QualityError
from cancelmart.sources import Sources
from cancelmart.sources.schemas import ORDER_COLUMNS, ORDER_FEES
from cancelmart.storage import Table, Warehouse

ORDER_TABLE = "orders"


def build_orders(sources: Sources) -> DataFrame:
    """Return each order's first cancellation record with the fees from its first extended record.

    Both sides are already deduplicated and partitioned by order number, so the join needs no
    shuffle and cannot be skewed.
    """
    orders = get_first_cancellations(sources["order_feed"]).select(*ORDER_COLUMNS)
    fees = get_first_extras(sources["order_extras"]).select("order_number", *ORDER_FEES)
    return orders.join(fees, "order_number", "left")


def find_new_orders(sources: Sources, table: Table) -> DataFrame:
    """Return the rows the next load would insert into `table`, regardless of source load time.

    Each feed is scanned once, and the anti join against existing keys reuses the ranking's shuffle.
    A null order number never matches, so every run reinserts that row and the checks report it.
    """
    orders = build_orders(sources)
    if not table.exists():
        return orders
    return orders.join(table.read().select("order_number"), "order_number", "left_anti")


def load_orders(
    sources: Sources,
    table: Table,
    run: int | None = None,
    *,
    full_refresh: bool = False,
    strict_partitions: bool = False,
) -> int:
    """Append new orders to `table`, tagged with `run_number`, and return the run number.

    The load is insert-only: existing rows are never updated, even if an earlier record or a fee
    arrives late. `full_refresh` rebuilds the table instead. Repeating a committed run is a no-op.

    Records with non-numeric partition values rank last. With `strict_partitions` they raise a
    QualityError that lists them, and nothing is written.
    """
    run = run or table.last_run() + 1
    if table.has_finished(run):
        return run
    if strict_partitions:
        check_partitions(sources).outcome()
    if full_refresh:
        table.replace(_with_run_number(build_orders(sources), run), run)
    else:
        table.append(_with_run_number(find_new_orders(sources, table), run), run)
    return run


def _with_run_number(orders: DataFrame, run: int) -> DataFrame:
    return orders.withColumn("run_number", lit(run))


def canceled_order_base(
    spark: SparkSession, location: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the order table from both feeds and return its 24 business columns.

    This is the full refresh. Use it when the insert-only table has drifted too far from the feeds.
    """
    table = Warehouse(spark, warehouse_dir).table(ORDER_TABLE)
    load_orders(Sources(spark, location), table, full_refresh=True)
    return table.read().drop("run_number")


def canceled_order_base_incremental(
    spark: SparkSession,
    location: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[datetime | None] = REPLAY_CUTOFFS,
    full_refresh: bool = False,
) -> DataFrame:
    """Run one insert-only load per cutoff and return the order table.

    With `full_refresh`, the first run overwrites the existing table.
    """
    sources = Sources(spark, location)
    table = Warehouse(spark, warehouse_dir).table(ORDER_TABLE)
    for index, cutoff in enumerate(cutoffs):
        load_orders(
            sources.as_of(cutoff), table, full_refresh=full_refresh and index == 0
        )
    return table.read()


def pending_order_load(
    spark: SparkSession,
    location: str,
    warehouse_dir: str | None = None,
    first_cutoff: datetime = PREVIOUS_CUTOFF,
) -> DataFrame:
    """Preview the rows that the next insert-only load would add, without writing them.

    If the table does not exist, it is first initialized with the orders as of `first_cutoff`.
    """
    sources = Sources(spark, location)
    table = Warehouse(spark, warehouse_dir).table(ORDER_TABLE)
    if not table.exists():
        load_orders(sources.as_of(first_cutoff), table)
    return find_new_orders(sources, table)


def strict_partition_check(
    spark: SparkSession,
    location: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the order table only if all partition values are numeric; return any invalid records.

    The result is empty if and only if the load succeeded. With `strict`, a validation failure
    raises QualityError instead.
    """
    sources = Sources(spark, location)
    table = Warehouse(spark, warehouse_dir).table(ORDER_TABLE)
    try:
        load_orders(sources, table, full_refresh=True, strict_partitions=True)
    except QualityError as error:
        return error.verdicts[0].outcome(strict)
    return find_invalid_partition_records(sources).limit(0)


def get_load_history(table: Table) -> DataFrame:
    """Return the inserted order count and cumulative table totals for each committed run.

    Rows are immutable, so one scan of the latest version covers every run since the last full
    refresh. The unpartitioned window processes only one row per run.
    """
    has_order_number = col("order_number").isNotNull()
    cumulative_window = Window.orderBy("run_number")
    insert_counts = (
        table.read()
        .groupBy("run_number")
        .agg(
            count_if(has_order_number).alias("added_orders"),
            count_if(~has_order_number).alias("nulls"),
        )
    )
    runs = table.spark.range(1).select(
        explode(lit(table.finished_runs())).alias("run_number")
    )
    return (
        runs.join(insert_counts, "run_number", "left")
        .fillna(0)
        .select(
            "run_number",
            "added_orders",
            F.sum("added_orders").over(cumulative_window).alias("stored_orders"),
            F.sum("nulls").over(cumulative_window).alias("stored_null_rows"),
        )
    )


def incremental_load_restart(
    spark: SparkSession,
    location: str,
    cutoffs: tuple[datetime, datetime, datetime | None] = REPLAY_CUTOFFS,
) -> DataFrame:
    """Simulate failure recovery of the order load on a scratch table and return its load history.

    The second run writes its data without committing and is then retried; a fourth run reprocesses
    the third run's input. Neither may lose or duplicate an order.
    """
    first_snapshot, second_snapshot, third_snapshot = map(
        Sources(spark, location).as_of, cutoffs
    )
    table = Warehouse(spark).table(ORDER_TABLE)
    load_orders(first_snapshot, table)
    table.write_data(_with_run_number(find_new_orders(second_snapshot, table), run=2))

    reopened_table = Warehouse(spark, table.root).table(ORDER_TABLE)
    for sources in (second_snapshot, third_snapshot, third_snapshot):
        load_orders(sources, reopened_table)
    return get_load_history(reopened_table)
