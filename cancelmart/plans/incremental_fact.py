"""Load the fact table incrementally, appending each run's new orders instead of rebuilding it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cancelmart.operators.joins import KeyBloomFilter
from cancelmart.periods import REPLAY_CUTOFFS
from cancelmart.plans.mart import to_fact
from cancelmart.plans.orders import load_orders
from cancelmart.plans.populations import (
    get_first_cancellations_per_period,
    prefilter_sources,
    filter_with_order_number,
)
from cancelmart.plans.report import build_report_for_subset
from cancelmart.sources import Sources
from cancelmart.storage import Table, Warehouse, materialize

ORDER_TABLE = "incremental_orders"
FACT_TABLE = "incremental_fact"

# Fact table columns used by finance, covering order amounts, payment and discount funding.
FINANCE_VIEW_COLUMNS = (
    "updated_ts",
    "order_status",
    "cancel_reason",
    "order_substatus",
    "placed_at",
    "order_id",
    "channel_order_id",
    "parent_order_id",
    "subtotal_amount",
    "shipping_amount",
    "shipping_discount_amount",
    "admin_discount_amount",
    "manufacturer_shipping_discount_amount",
    "retailer_shipping_discount_amount",
    "shipping_tax_amount",
    "handling_amount",
    "payment_method_type",
    "retail_delivery_fee",
    "handling_tax_amount",
    "item_id",
    "manufacturer_item_discount_amount",
    "retailer_item_discount_amount",
    "run_number",
)


def load_fact_incrementally(
    sources: Sources, orders: Table, fact: Table, run: int | None = None
) -> None:
    """Load newly canceled orders with an order number into `orders` and append them to `fact`.

    Every completed order load missing from the fact table is processed, so the next call recovers
    from a failure between the two writes. Rows keep the lookup values from the run that inserted
    them. This function must be the only writer to `orders`.
    """
    load_orders(
        sources.with_tables(order_feed=filter_with_order_number(sources["order_feed"])),
        orders,
        run,
    )
    last_fact_run = fact.last_run()
    for order_run in orders.finished_runs(last=orders.last_run() - last_fact_run):
        if order_run > last_fact_run:
            report = build_report_for_subset(
                orders.read_added(order_run), sources, keep=["run_number"]
            )
            fact.append(to_fact(report), order_run)


def _prefilter_for_cutoffs(
    cutoffs: Sequence[datetime | None], sources: Sources
) -> Sources:
    """Prefilter the largest source tables to the rows the runs may need and materialize them."""
    cancellations = materialize(
        get_first_cancellations_per_period(
            filter_with_order_number(sources["order_feed"]), cutoffs
        )
    )
    filtered_sources = prefilter_sources(
        cancellations, sources, "order_extras", "order_lines"
    )
    address_filter = KeyBloomFilter(
        cancellations.selectExpr("shipping_address_id AS id")
    )
    return sources.with_tables(
        # Few records remain per order, so ranking them before the shuffle would only waste memory.
        order_feed=cancellations.repartition("order_number"),
        order_extras=materialize(filtered_sources["order_extras"]),
        order_lines=materialize(filtered_sources["order_lines"]),
        ship_addresses=materialize(
            address_filter.candidates(sources["ship_addresses"])
        ),
    )


def canceled_orders_fact_incremental(
    spark: SparkSession,
    location: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[datetime | None] = REPLAY_CUTOFFS,
) -> DataFrame:
    """Run one incremental load per cutoff and return the finance columns of the whole fact table.

    Each run enriches only its new orders, so rows keep the lookup values as of their load date.
    All runs in one call share a single scan of the feeds, order lines and addresses.
    """
    sources = Sources(spark, location)
    warehouse = Warehouse(spark, warehouse_dir)
    fact = warehouse.table(FACT_TABLE)
    # Prefilter only when caught up: a pending load may contain orders no longer in the feed.
    is_caught_up = fact.last_run() == warehouse.table(ORDER_TABLE).last_run()
    if is_caught_up and len(cutoffs) > 1:
        sources = _prefilter_for_cutoffs(cutoffs, sources)
    for cutoff in cutoffs:
        load_fact_incrementally(
            sources.as_of(cutoff), warehouse.table(ORDER_TABLE), fact
        )
    return fact.read().select(*FINANCE_VIEW_COLUMNS)
