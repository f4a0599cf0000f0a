"""Build the fact table by mapping report columns to the public schema."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cancelmart.functions.times import utc_now
from cancelmart.plans.orders import build_orders
from cancelmart.plans.report import (
    PREFIX,
    REPORT_TABLE,
    rebuild_report,
    build_report_for_subset,
)
from cancelmart.quality.freshness import (
    HOURLY,
    get_file_modification_times,
    check_freshness,
)
from cancelmart.quality.verdict import ValidationResult, record_results
from cancelmart.sources import Sources
from cancelmart.storage import Table, Warehouse, materialize

STAGING_TABLE = "fact_staging"
REPORT_FRESHNESS_TABLE = "report_freshness"

# Maps each public fact table column to its source report column (without the prefix).
PUBLIC_NAMES = {
    "updated_ts": "updated_time_stamp",
    "order_status": "status",
    "cancel_reason": "cancel_reason",
    "order_substatus": "cancel_subreason",
    "buyer_comments": "cancel_note",
    "placed_at": "placed_time_stamp",
    "order_id": "identifier",
    "order_type": "type",
    "channel_order_id": "channel_order_identifier",
    "parent_order_id": "parent_order_identifier",
    "parent_company_id": "parent_account_identifier",
    "parent_company_label": "parent_account_label",
    "channel_id": "sales_channel_identifier",
    "channel_label": "sales_channel_label",
    "channel_type": "sales_channel_type",
    "channel_owner_id": "sales_channel_owner_identifier",
    "channel_owner_label": "sales_channel_owner_label",
    "currency": "currency",
    "subtotal_amount": "subtotal_amount",
    "shipping_amount": "shipping_amount",
    "shipping_discount_amount": "shipping_discount_amount",
    "admin_discount_amount": "admin_discount_amount",
    "manufacturer_shipping_discount_amount": "manufacturer_shipping_discount_amount",
    "retailer_shipping_discount_amount": "retailer_shipping_discount_amount",
    "shipping_tax_amount": "shipping_tax_amount",
    "shipping_insurance": "shipping_insurance",
    "handling_amount": "handling_amount",
    "payment_method_type": "initial_successful_payment_method",
    "total_amount": "total_amount",
    "retail_delivery_fee": "retail_delivery_fee",
    "handling_tax_amount": "handling_tax_amount",
    "franchiser_id": "item_franchiser_account_identifier",
    "franchiser_label": "item_franchiser_account_label",
    "franchiser_channel_tier": "channel_tier",
    "franchisee_id": "item_franchisee_id",
    "franchisee_label": "item_franchisee_label",
    "franchisee_dealer_name": "item_franchisee_name",
    "franchisee_dealer_code": "item_franchisee_code",
    "franchiser_sales_region_primary": "item_franchiser_geographic_level_1",
    "franchiser_sales_region_secondary": "item_franchiser_geographic_level_2",
    "franchiser_sales_region_tertiary": "item_franchiser_geographic_level_3",
    "seller_id": "seller_identifier",
    "seller_label": "seller_label",
    "seller_country": "seller_country",
    "seller_state_province": "seller_state_province",
    "shipping_country": "shipping_country",
    "shipping_state_province": "shipping_state_province",
    "item_id": "item_identifier",
    "item_part_number": "item_part_number",
    "item_brand_label": "item_brand_label",
    "item_core_charge_amount": "item_core_charge_amount",
    "item_price": "item_amount",
    "item_quantity": "item_quantity",
    "manufacturer_item_discount_amount": "item_manufacturer_item_discount_amount",
    "retailer_item_discount_amount": "item_retailer_item_discount_amount",
    "item_sales_tax_amount": "item_sales_tax",
    "item_est_dealer_net": "item_est_dealer_net",
    "item_product_type": "item_product_type",
    "item_category": "item_part_category",
    "item_subcategory": "item_part_subcategory",
    "item_type": "item_part_type",
    "item_vehicle_year": "item_vehicle_year_selected",
    "item_vehicle_make": "item_vehicle_make_selected",
    "item_vehicle_model": "item_vehicle_model_selected",
}

# Fact table columns used by the catalog and pricing teams, covering canceled item details.
ITEM_VIEW_COLUMNS = (
    "order_id",
    "order_type",
    "channel_label",
    "channel_type",
    "currency",
    "total_amount",
    "franchiser_channel_tier",
    "franchisee_id",
    "item_id",
    "item_part_number",
    "item_brand_label",
    "item_core_charge_amount",
    "item_price",
    "item_quantity",
    "item_sales_tax_amount",
    "item_est_dealer_net",
    "item_product_type",
    "item_category",
    "item_subcategory",
    "item_type",
    "item_vehicle_year",
    "item_vehicle_make",
    "item_vehicle_model",
)


def to_fact(report: DataFrame) -> DataFrame:
    """Map each report row to the fact schema, omitting the two internal brand-owner columns."""
    passthrough_columns = [
        name for name in report.columns if not name.startswith(PREFIX)
    ]
    rename_exprs = [
        f"{PREFIX}{source} AS {name}" for name, source in PUBLIC_NAMES.items()
    ]
    return report.selectExpr(*rename_exprs, *passthrough_columns)


def build_fact(sources: Sources) -> DataFrame:
    """Build the fact table directly from the sources, for analyses that need no persisted copy."""
    return to_fact(build_report_for_subset(materialize(build_orders(sources)), sources))


def stage_fact(
    report: Table,
    staging: Table,
    results_table: Table,
    run: int | None = None,
    now: datetime | None = None,
) -> ValidationResult:
    """Rebuild `staging` from the stored report and return whether that was fresh and non-empty.

    This step may be scheduled separately from the report, so it checks the age of the report's
    files as of `now` (default: the current time). A stale report is recorded in `results_table`
    but still used.
    """
    report_df = report.read()
    run = run or max(staging.last_run(), results_table.last_run()) + 1
    freshness = check_freshness(
        report.name, get_file_modification_times(report_df), HOURLY, now or utc_now()
    )
    result = record_results(freshness, results_table, run)
    staging.replace(to_fact(report_df), run)
    return result


def canceled_orders_mart(
    spark: SparkSession,
    location: str,
    warehouse_dir: str | None = None,
    report_table: str = REPORT_TABLE,
    tier_list: str | None = None,
    now: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild and write the staging fact table, then return the item columns of all its rows.

    Reads the stored `report_table`, building it first if it is missing or a `tier_list` is given.
    A stale or empty report is logged, and raises an error if `strict` is set.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    report = warehouse.table(report_table)
    staging = warehouse.table(STAGING_TABLE)
    if tier_list or not report.exists():
        rebuild_report(Sources(spark, location, tier_list), warehouse, report_table)
    stage_fact(
        report, staging, warehouse.table(REPORT_FRESHNESS_TABLE), now=now
    ).outcome(strict)
    return staging.read().select(*ITEM_VIEW_COLUMNS)
