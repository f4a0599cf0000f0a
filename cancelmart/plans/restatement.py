"""Restate the live fact table after a change to the superstore tier list."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from cancelmart.operators.joins import union_all
from cancelmart.plans.publish import LIVE_TABLE, build_and_publish
from cancelmart.sources import Sources
from cancelmart.storage import Warehouse


def restate_tiers(sources: Sources, warehouse: Warehouse, tier_list: str) -> DataFrame:
    """Republish the fact table using the CSV file `tier_list` and compare it to the prior version.

    Returns the live row counts per order and tier before and after, as `old_rows` and `new_rows`.
    """
    versions = {"old_rows": warehouse.table(LIVE_TABLE).read()}
    updated_sources = replace(sources, tier_list=tier_list)
    versions["new_rows"] = build_and_publish(updated_sources, warehouse).read()
    combined = union_all(
        df.withColumn("version", lit(name)) for name, df in versions.items()
    )
    return combined.groupBy("order_id", "franchiser_channel_tier").agg(
        *(count_if(col("version") == name).alias(name) for name in versions)
    )
