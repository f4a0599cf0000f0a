"""Maintain each order's current state by upserting batches from the change feed."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, max_by, struct, when

from cancelmart.functions.columns import all_not_null
from cancelmart.functions.feed import has_canceled_status
from cancelmart.functions.times import month_of
from cancelmart.operators.joins import KeyBloomFilter
from cancelmart.operators.ledger import insert_if_absent
from cancelmart.operators.upsert import upsert
from cancelmart.periods import REPLAY_CUTOFFS
from cancelmart.plans.populations import load_range_predicate
from cancelmart.sources import Sources
from cancelmart.storage import Table, Warehouse

STATE_TABLE = "order_state"
REJECT_TABLE = "order_state_rejects"

_STATE_COLUMNS = (
    "feed_id",
    "order_status",
    "updated_ts",
    "customer_id",
    "total_amount",
)
_MONTH_COLUMN = "first_load_month"


def upsert_states(
    batch: DataFrame, states: Table, rejects: Table, run: int | None = None
) -> None:
    """Upsert feed records into `states`; those with no order number or update time go to `rejects`.

    Late, duplicate and replayed records are handled safely. States are partitioned by the month in
    which the order was first loaded, and only partitions with a changed state are rewritten.
    """
    run = run or states.last_run() + 1
    is_valid = all_not_null("order_number", "updated_ts")
    insert_if_absent(batch.filter(~is_valid).distinct(), rejects, ["feed_id"], run)

    canceled_ts = when(has_canceled_status(), col("updated_ts"))
    updates = batch.filter(is_valid).select(
        "order_number",
        *_STATE_COLUMNS,
        canceled_ts.alias("first_canceled_ts"),
        month_of("loaded_at").alias(_MONTH_COLUMN),
    )
    existing = updates.limit(0)
    if states.exists():
        existing = KeyBloomFilter(updates.select("order_number")).candidates(
            states.read()
        )
    upsert(
        _get_changed_states(updates, existing),
        states,
        "order_number",
        _MONTH_COLUMN,
        run,
    )


def _get_changed_states(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the states that `updates` add or change, regardless of arrival order or duplicates."""
    before = existing.withColumn(
        "before", struct("feed_id", "first_canceled_ts", _MONTH_COLUMN)
    )
    merged = (
        updates.unionByName(before, allowMissingColumns=True)
        .groupBy("order_number")
        .agg(
            max_by(struct(*_STATE_COLUMNS), struct("updated_ts", "feed_id")).alias(
                "newest"
            ),
            *(
                F.min(name).alias(name)
                for name in ("first_canceled_ts", _MONTH_COLUMN, "before")
            ),
        )
    )
    is_unchanged = "newest.feed_id <=> before.feed_id AND first_canceled_ts <=> before.first_canceled_ts"
    month = coalesce(f"before.{_MONTH_COLUMN}", _MONTH_COLUMN).alias(_MONTH_COLUMN)
    changed = merged.filter(~expr(is_unchanged))
    return changed.select("order_number", "newest.*", "first_canceled_ts", month)


def order_state_upsert(
    spark: SparkSession,
    location: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[datetime | None] = REPLAY_CUTOFFS,
) -> DataFrame:
    """Upsert the feed in one batch per cutoff and return every order's current state.

    The state is the order's latest record by update time, regardless of status or source.
    `first_canceled_ts` is retained even if the order was later reinstated.
    """
    feed = Sources(spark, location)["order_feed"]
    warehouse = Warehouse(spark, warehouse_dir)
    states = warehouse.table(STATE_TABLE)
    for start, end in pairwise([None, *cutoffs]):
        upsert_states(
            feed.filter(load_range_predicate(feed, start, end)),
            states,
            warehouse.table(REJECT_TABLE),
        )
    return states.read().drop(_MONTH_COLUMN)
