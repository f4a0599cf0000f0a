"""The report: canceled orders of non-test sellers at item grain, with all 66 attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelmart.operators.joins import never_broadcast
from cancelmart.plans import enrichment
from cancelmart.plans.items import with_items
from cancelmart.plans.orders import ORDER_TABLE, load_orders
from cancelmart.plans.populations import prefilter_sources
from cancelmart.sources import Sources
from cancelmart.sources.schemas import FEED_RECORD_IDS, ORDER_AMOUNTS, SCHEMAS
from cancelmart.storage import Table, Warehouse, materialize

REPORT_TABLE = "report"
PREFIX = "sales_order_"

_COLUMN_RENAMES = {"order_number": "identifier", "order_type": "type"}

# Maps unprefixed report columns to the order table columns they are copied from.
_ORDER_COLUMN_MAPPING = {
    "parent_order_identifier": "parent_order_number",
    "channel_order_identifier": "channel_order_number",
    "placed_time_stamp": "placed_ts",
    "updated_time_stamp": "updated_ts",
    "status": "order_status",
    "cancel_reason": "cancel_reason",
    "cancel_subreason": "order_substatus",
    "cancel_note": "buyer_comments",
    "currency": "order_currency",
    **{amount: amount for amount in ORDER_AMOUNTS},
    "retail_delivery_fee": "retail_delivery_fee",
    "shipping_insurance": "shipping_insurance_amount",
}

# A subset of report columns that covers the output of each kind of enrichment.
_OVERVIEW_COLUMNS = (
    "type",
    "item_identifier",
    "item_amount",
    "item_est_dealer_net",
    "identifier",
    "seller_identifier",
    "item_part_type",
    "sales_channel_owner_label",
    "item_brand_owner_identifier",
    "item_brand_owner_label",
    "item_franchisee_id",
    "channel_tier",
    "sales_channel_type",
    "sales_channel_identifier",
    "sales_channel_label",
    "updated_time_stamp",
    "cancel_reason",
    "currency",
    "total_amount",
    "retail_delivery_fee",
    "shipping_country",
    "seller_country",
    "item_quantity",
)


def build_report(
    orders: DataFrame, sources: Sources, keep: Sequence[str] = ()
) -> DataFrame:
    """Enrich materialized `orders`, which must be unique on order number plus the `keep` columns.

    Output rows are distinct, but an item fans out to multiple rows when lookup rows conflict or its
    seller has several franchises, so summing amounts directly can double count.

    Orders and items are enriched separately and joined in the final stage. Both sides are distinct,
    so their join is too: full-width rows are written without being shuffled or deduplicated.
    """
    sources.open_together(*(name for name in SCHEMAS if name not in FEED_RECORD_IDS))
    order_facets = (
        enrichment.type_facet(),
        enrichment.attribution_facet(),
        enrichment.label_facet(),
        enrichment.tier_facet(sources),
        enrichment.order_facet(),
        enrichment.shipping_discount_facet(),
    )
    enriched_orders = materialize(
        enrichment.enrich_with_duplicates(orders, sources, *order_facets, keep=keep)
    )
    join_keys = ["order_number", *keep]
    base_orders = orders.selectExpr(
        *join_keys,
        *(f"{source} AS {name}" for name, source in _ORDER_COLUMN_MAPPING.items()),
    )
    wide_orders = (
        enriched_orders.repartition(*join_keys)
        .distinct()
        .join(never_broadcast(base_orders), join_keys)
    )
    report = with_items(wide_orders, enriched_orders, sources)
    output_columns = (
        name if name in keep else PREFIX + _COLUMN_RENAMES.get(name, name)
        for name in report.columns
    )
    return report.toDF(*output_columns)


def build_report_for_subset(
    orders: DataFrame, sources: Sources, keep: Sequence[str] = ()
) -> DataFrame:
    """Run `build_report` on a small, materialized subset of orders, such as the canceled ones.

    Source rows for other orders are filtered out at scan time to avoid shuffling them.
    """
    order_keyed_tables = ("order_lines", "order_checkouts", "line_discounts")
    return build_report(
        orders, prefilter_sources(orders, sources, *order_keyed_tables), keep
    )


def rebuild_report(
    sources: Sources, warehouse: Warehouse, table_name: str = REPORT_TABLE
) -> Table:
    """Load new orders, rebuild the report from the order table, and return the report table."""
    order_table = warehouse.table(ORDER_TABLE)
    report_table = warehouse.table(table_name)
    load_orders(sources, order_table)
    report_table.replace(build_report_for_subset(order_table.read(), sources))
    return report_table


def canceled_orders_report(
    spark: SparkSession,
    location: str,
    warehouse_dir: str | None = None,
    tier_list: str | None = None,
) -> DataFrame:
    """Rebuild and store the item-level report, and return the overview columns for all rows.

    The order table is brought up to date first. The stored `report` table has all 66 columns.
    """
    report_table = rebuild_report(
        Sources(spark, location, tier_list), Warehouse(spark, warehouse_dir)
    )
    return report_table.read().select(*(PREFIX + name for name in _OVERVIEW_COLUMNS))
