"""Backfill late-arriving fees, which stay null because the insert-only load never updates rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from cancelmart.functions.columns import any_of
from cancelmart.functions.times import month_of
from cancelmart.operators.upsert import upsert
from cancelmart.periods import PREVIOUS_CUTOFF
from cancelmart.plans.orders import build_orders
from cancelmart.plans.populations import filter_with_order_number
from cancelmart.sources import Sources
from cancelmart.sources.schemas import ORDER_FEES
from cancelmart.storage import Table, Warehouse

BACKFILLED_TABLE = "backfilled_orders"

_MONTH_COLUMN = "cancel_month"


def merge_changes(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the rows to upsert: new orders, and stored orders with a null fee now backfilled.

    Both inputs have one row per order number. For stored orders that have both fees, only the order
    number and month are shuffled. Merging the same snapshot again produces no changes.
    """
    has_null_fee = any_of(col(fee).isNull() for fee in ORDER_FEES)
    existing = stored.select(
        "order_number", _MONTH_COLUMN, when(has_null_fee, struct("*")).alias("old")
    )
    backfilled = col("old").withField("merge_action", lit("backfilled"))
    for fee in ORDER_FEES:
        backfilled = backfilled.withField(fee, coalesce(f"old.{fee}", f"new.{fee}"))
    can_backfill = col("old").isNotNull() & any_of(
        col(f"old.{fee}").isNull() & col(f"new.{fee}").isNotNull() for fee in ORDER_FEES
    )
    incoming = _with_merge_metadata(snapshot, "inserted").select(
        "order_number", struct("*").alias("new")
    )
    change = when(col(_MONTH_COLUMN).isNull(), col("new")).when(
        can_backfill, backfilled
    )
    changes = incoming.join(existing, "order_number", "left").select(
        change.alias("change")
    )
    return changes.filter(col("change").isNotNull()).select("change.*")


def backfill_fees(sources: Sources, table: Table) -> None:
    """Load canceled orders that have an order number, merging changes if the table already exists.

    The table is partitioned by cancellation month; unchanged partitions are not rewritten.
    """
    snapshot = filter_with_order_number(build_orders(sources))
    if table.exists():
        updates = merge_changes(table.read(), snapshot)
    else:
        updates = _with_merge_metadata(snapshot, "unchanged")
    upsert(updates, table, "order_number", _MONTH_COLUMN)


def _with_merge_metadata(orders: DataFrame, action: str) -> DataFrame:
    return orders.withColumns(
        {"merge_action": lit(action), _MONTH_COLUMN: month_of("updated_ts")}
    )


def late_fee_backfill(
    spark: SparkSession,
    location: str,
    warehouse_dir: str | None = None,
    first_cutoff: datetime = PREVIOUS_CUTOFF,
) -> DataFrame:
    """Merge late-arriving fees into stored orders and return each order's fees and merge action.

    If the table does not exist, it is initialized with the orders as of `first_cutoff`.
    """
    sources = Sources(spark, location)
    table = Warehouse(spark, warehouse_dir).table(BACKFILLED_TABLE)
    if not table.exists():
        backfill_fees(sources.as_of(first_cutoff), table)
    backfill_fees(sources, table)
    return table.read().select(
        "order_number", "updated_ts", *ORDER_FEES, "merge_action"
    )
