"""Incremental order ingestion from landing folders, where files can arrive months late."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cancelmart.functions.times import utc_now
from cancelmart.plans.orders import ORDER_TABLE, get_load_history, load_orders
from cancelmart.quality.freshness import SOURCE_THRESHOLDS, check_source_freshness
from cancelmart.quality.verdict import record_results
from cancelmart.sources import Sources
from cancelmart.sources.schemas import FEED_RECORD_IDS
from cancelmart.storage import Warehouse

FRESHNESS_TABLE = "intake_freshness"


def ingest_feeds(
    sources: Sources, warehouse: Warehouse, now: datetime | None = None
) -> None:
    """Check feed freshness by file modification time and load new orders from all available files.

    `now` defaults to the current UTC time. A stale or empty feed raises QualityError, but only
    after the load.
    """
    sources = sources.reopened()
    thresholds = {feed: SOURCE_THRESHOLDS[feed] for feed in FEED_RECORD_IDS}
    order_table = warehouse.table(ORDER_TABLE)
    run = order_table.last_run() + 1
    freshness_results = check_source_freshness(
        sources, thresholds, now or utc_now(), by_files=True
    )
    verdict = record_results(freshness_results, warehouse.table(FRESHNESS_TABLE), run)
    load_orders(sources, order_table, run)
    verdict.outcome()


def get_intake_history(warehouse: Warehouse) -> DataFrame:
    """Return the row count, age and freshness status per run and feed, and orders added per run."""
    loads = get_load_history(warehouse.table(ORDER_TABLE))
    return (
        warehouse.table(FRESHNESS_TABLE)
        .read()
        .join(loads, "run_number")
        .select(
            "run_number",
            col("source_table").alias("feed_name"),
            "row_count",
            "age_seconds",
            "status",
            "added_orders",
        )
    )
