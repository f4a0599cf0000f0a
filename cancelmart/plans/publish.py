"""Publish the staged fact table to the live table with an atomic swap."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cancelmart.periods import PREVIOUS_CUTOFF
from cancelmart.plans.mart import STAGING_TABLE, build_fact
from cancelmart.sources import Sources
from cancelmart.storage import Table, Warehouse

LIVE_TABLE = "fact"

# Fact table columns used by account managers, covering the parties involved in each order.
ACCOUNT_VIEW_COLUMNS = (
    "buyer_comments",
    "order_id",
    "parent_company_id",
    "parent_company_label",
    "channel_id",
    "channel_owner_id",
    "channel_owner_label",
    "shipping_insurance",
    "franchiser_id",
    "franchiser_label",
    "franchisee_label",
    "franchisee_dealer_name",
    "franchisee_dealer_code",
    "franchiser_sales_region_primary",
    "franchiser_sales_region_secondary",
    "franchiser_sales_region_tertiary",
    "seller_id",
    "seller_label",
    "seller_country",
    "seller_state_province",
    "shipping_country",
    "shipping_state_province",
    "item_id",
)


def publish(staging: Table, live: Table, run: int | None = None) -> None:
    """Atomically replace `live` with the latest version of `staging` in the same warehouse.

    No data is copied. Staged data directories are immutable, so the live table's next commit
    manifest just references them. The swap writes one small file regardless of table size, and
    readers see either the old or the new version.
    """
    if staging.root != live.root:
        raise ValueError("the staging and the live table must be in one warehouse")
    if not live.has_finished(run):
        live.finish(staging.receipt(), run)


def build_and_publish(sources: Sources, warehouse: Warehouse) -> Table:
    """Stage the fact table directly from the sources, publish it, and return the live table."""
    staging = warehouse.table(STAGING_TABLE)
    live = warehouse.table(LIVE_TABLE)
    staging.replace(build_fact(sources))
    publish(staging, live)
    return live


def canceled_orders_publish(
    spark: SparkSession,
    location: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[datetime | None] = (PREVIOUS_CUTOFF, None),
    tier_list: str | None = None,
) -> DataFrame:
    """Publish one version of the fact table per cutoff and return the live account view columns.

    Each version is built in staging from the feed records loaded before its cutoff, then fully
    replaces the live table.
    """
    sources = Sources(spark, location, tier_list)
    warehouse = Warehouse(spark, warehouse_dir)
    for cutoff in cutoffs:
        build_and_publish(sources.as_of(cutoff), warehouse)
    return warehouse.table(LIVE_TABLE).read().select(*ACCOUNT_VIEW_COLUMNS)
