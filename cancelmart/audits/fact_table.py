"""Audits of the fact table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from cancelmart.functions.money import TOTAL_TYPE, zero_if_null
from cancelmart.operators.diff import (
    union_versions,
    find_changed_keys,
    symmetric_difference,
)
from cancelmart.operators.joins import semi_join
from cancelmart.periods import PREVIOUS_CUTOFF
from cancelmart.plans.mart import build_fact, to_fact
from cancelmart.plans.orders import build_orders
from cancelmart.plans.report import build_report_for_subset
from cancelmart.sources import Sources
from cancelmart.storage import materialize

# Columns that commonly cause an item to fan out into multiple rows.
_FANOUT_CAUSES = {
    "franchisee_count": "franchisee_id",
    "channel_label_count": "channel_label",
    "tier_count": "franchiser_channel_tier",
    "cost_count": "item_est_dealer_net",
}


def find_duplicate_items(fact: DataFrame) -> DataFrame:
    """Return items with multiple fact rows, with their fan-out causes and overstated value."""
    item_value = zero_if_null(col("item_price") * col("item_quantity"))
    item_keys = ["order_id", "item_id"]
    item_rows = materialize(
        fact.select(*item_keys, *_FANOUT_CAUSES.values(), item_value.alias("value"))
    )
    duplicate_keys = item_rows.groupBy(*item_keys).count().filter(col("count") > 1)
    # Spark expands the input once per distinct count, so filter to duplicate items first.
    return (
        semi_join(item_rows, duplicate_keys, item_keys)
        .groupBy(*item_keys)
        .agg(
            count("*").alias("row_count"),
            # Wrap each column in a struct so that null counts as a distinct value.
            *(
                count_distinct(struct(column)).alias(name)
                for name, column in _FANOUT_CAUSES.items()
            ),
            (F.sum("value") - F.max("value"))
            .cast(TOTAL_TYPE)
            .alias("overstated_value"),
        )
    )


def fact_fanout_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find items that would be counted more than once when summing the fact table.

    `overstated_value` is the sum of price times quantity over an item's rows, minus the maximum.
    """
    return find_duplicate_items(build_fact(Sources(spark, location)))


def fact_change_set(
    spark: SparkSession, location: str, old_cutoff: datetime = PREVIOUS_CUTOFF
) -> DataFrame:
    """List the orders whose fact rows a publish would change relative to the `old_cutoff` version.

    Both versions use the same lookups, so only orders whose order-level row changed are enriched.
    """
    sources = Sources(spark, location)
    versions = union_versions(
        build_orders(sources.as_of(old_cutoff)), build_orders(sources)
    )
    report = build_report_for_subset(
        materialize(symmetric_difference(versions)), sources, keep=["is_new"]
    )
    return find_changed_keys(to_fact(report), "order_id")
