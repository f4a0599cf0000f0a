"""Data quality check suites for the order table, the report and the live fact table."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cancelmart.functions.channel import (
    DEALER_TIER,
    OTHER_TIER,
    RETAIL,
    SUPERSTORE_TIER,
    WHOLESALE,
)
from cancelmart.functions.feed import CANCELED
from cancelmart.plans.mart import PUBLIC_NAMES
from cancelmart.plans.orders import ORDER_TABLE, load_orders
from cancelmart.plans.publish import LIVE_TABLE, build_and_publish
from cancelmart.plans.report import PREFIX, REPORT_TABLE, rebuild_report
from cancelmart.quality.checks import (
    Check,
    accepted_values,
    evaluate_checks,
    count_failures_by_key,
    not_empty,
    not_null,
    quantity_positive,
    unique,
    valid_amounts,
)
from cancelmart.quality.verdict import WARN, ValidationResult, record_results
from cancelmart.sources import Sources
from cancelmart.sources.schemas import (
    ITEM_DISCOUNTS,
    ORDER_AMOUNTS,
    ORDER_FEES,
    SHIPPING_DISCOUNTS,
)
from cancelmart.storage import Table, Warehouse

# Values that downstream consumers of the fact table expect.
PAYMENT_METHODS = ("Card", "Offline Payments", "Wallet")
CHANNEL_TYPES = (
    "Amazon",
    "eBay",
    "PluginStore",
    "VirtualPartsCounter",
    "Walmart",
    "Webstore",
    "Wholesale",
)

ORDER_CHECKS = (
    not_empty(),
    unique("order_number"),
    *map(
        not_null,
        ("order_number", "customer_id", "placed_ts", "updated_ts", "order_status"),
    ),
    *map(not_null, ("product_hash", "type", "order_currency")),
    accepted_values("order_status", [CANCELED]),
    *valid_amounts(*ORDER_AMOUNTS, *ORDER_FEES),
)

FACT_CHECKS = (
    not_empty(),
    *map(
        not_null, ("order_id", "placed_at", "updated_ts", "order_status", "order_type")
    ),
    *map(
        not_null, ("currency", "franchiser_channel_tier", "seller_id", "seller_label")
    ),
    *map(not_null, ("item_id", "item_quantity")),
    *(not_null(name, WARN) for name in ("channel_id", "channel_label", "channel_type")),
    not_null("item_part_number", WARN),
    accepted_values("order_status", [CANCELED]),
    accepted_values("order_type", [WHOLESALE, RETAIL]),
    accepted_values(
        "franchiser_channel_tier", [SUPERSTORE_TIER, DEALER_TIER, OTHER_TIER]
    ),
    accepted_values("payment_method_type", PAYMENT_METHODS),
    accepted_values("channel_type", CHANNEL_TYPES, WARN),
    quantity_positive("item_quantity"),
    *valid_amounts(*ORDER_AMOUNTS, "retail_delivery_fee", "shipping_insurance"),
    *valid_amounts(*SHIPPING_DISCOUNTS, *ITEM_DISCOUNTS),
    *valid_amounts(
        "item_price",
        "item_core_charge_amount",
        "item_sales_tax_amount",
        "item_est_dealer_net",
    ),
)

# The report runs every fact table check, and also warns about channels without an owner.
REPORT_CHECKS = tuple(
    replace(check, column=PREFIX + PUBLIC_NAMES[check.column]) if check.rule else check
    for check in (*FACT_CHECKS, not_null("channel_owner_id", WARN))
)


def check_table(table: Table, checks: Sequence[Check]) -> ValidationResult:
    """Validate a table and append the results to `<name>_checks` in the same warehouse."""
    results_table = Warehouse(table.spark, table.root).table(f"{table.name}_checks")
    return record_results(evaluate_checks(table.read(), checks), results_table)


def order_base_checks(
    spark: SparkSession,
    location: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the order table, then persist and return one result per check.

    The table is built first if it is missing. Errors are logged, and raised if `strict`.
    """
    orders_table = Warehouse(spark, warehouse_dir).table(ORDER_TABLE)
    if not orders_table.exists():
        load_orders(Sources(spark, location), orders_table)
    return check_table(orders_table, ORDER_CHECKS).outcome(strict)


def report_checks(
    spark: SparkSession,
    location: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the report table, then persist and return one result per check.

    The table is built first if it is missing. Errors are logged, and raised if `strict`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    report_table = warehouse.table(REPORT_TABLE)
    if not report_table.exists():
        rebuild_report(Sources(spark, location), warehouse)
    return check_table(report_table, REPORT_CHECKS).outcome(strict)


def published_fact_checks(
    spark: SparkSession,
    location: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the live fact table, then persist and return one result per check.

    The table is published first if it is missing. Errors are logged, and raised if `strict`.
    """
    return check_table(
        _get_or_build_live_table(spark, location, warehouse_dir), FACT_CHECKS
    ).outcome(strict)


def failing_fact_items(
    spark: SparkSession, location: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the order items that fail each check on the live fact table, for remediation.

    The table is published first if it is missing.
    """
    live_table = _get_or_build_live_table(spark, location, warehouse_dir)
    return count_failures_by_key(
        live_table.read(), FACT_CHECKS, ["order_id", "item_id"]
    )


def _get_or_build_live_table(
    spark: SparkSession, location: str, warehouse_dir: str | None
) -> Table:
    warehouse = Warehouse(spark, warehouse_dir)
    live_table = warehouse.table(LIVE_TABLE)
    return (
        live_table
        if live_table.exists()
        else build_and_publish(Sources(spark, location), warehouse)
    )
