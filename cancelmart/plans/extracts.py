"""Export the live fact table as one CSV extract per manufacturer."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    substring,
)

from cancelmart.functions.columns import all_not_null, sum_counts
from cancelmart.functions.money import sum_amounts
from cancelmart.plans.publish import LIVE_TABLE, build_and_publish
from cancelmart.sources import Sources
from cancelmart.storage import Receipt, Table, Warehouse, csv, files

EXTRACT_TABLE = "manufacturer_extracts"
MANIFEST_TABLE = "manufacturer_manifest"


def folder_name(franchiser_id: Column) -> Column:
    """Return a manufacturer folder name that is safe and unique on any file system."""
    sanitized_id = substring(regexp_replace(franchiser_id, "[^A-Za-z0-9]", "_"), 1, 40)
    return concat(sanitized_id, lit("-"), substring(sha2(franchiser_id, 256), 1, 20))


def write_extracts(fact: DataFrame, extracts: Table) -> None:
    """Write a `manufacturer=<name>` partition per franchiser and commit them as current.

    Previous extracts remain on disk but are no longer referenced. Rebalancing produces a single
    file for a small manufacturer and splits a large one across many tasks.
    """
    folder = f"{extracts.name}/data/{uuid4().hex}"
    attributed = fact.filter(all_not_null("franchiser_id"))
    df = attributed.withColumn("manufacturer", folder_name(col("franchiser_id")))
    csv.write(
        df.hint("rebalance", "manufacturer"),
        f"{extracts.root}/{folder}",
        ["manufacturer"],
    )
    partitions = files.names(extracts.spark, f"{extracts.root}/{folder}/manufacturer=*")
    extracts.finish(
        Receipt([f"{folder}/{name}" for name in partitions], fact.schema.jsonValue())
    )


def read_extracts(extracts: Table) -> DataFrame:
    """Read all current extracts back from CSV, as their recipients would."""
    receipt = extracts.receipt()
    paths = [f"{extracts.root}/{folder}" for folder in receipt.folders]
    return csv.read(extracts.spark, paths, receipt.struct)


def control_totals(df: DataFrame) -> DataFrame:
    """Compute the control totals that recipients use to verify an extract is complete."""
    return df.groupBy("franchiser_id", "currency").agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("order_count"),
        count_distinct("order_id", "item_id").alias("item_count"),
        sum_amounts("item_price").alias("price_sum"),
        sum_counts(octet_length("buyer_comments")).alias("comment_bytes"),
        count_if(col("buyer_comments").isNull()).alias("null_comments"),
        F.max("updated_ts").alias("newest_updated_ts"),
    )


def manufacturer_extracts(
    spark: SparkSession, location: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each manufacturer's rows of the live fact table as CSV and return the manifest.

    The fact table is published first if missing. The manifest is computed from the written files.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    live, extracts, manifest = map(
        warehouse.table, (LIVE_TABLE, EXTRACT_TABLE, MANIFEST_TABLE)
    )
    if not live.exists():
        build_and_publish(Sources(spark, location), warehouse)
    write_extracts(live.read(), extracts)
    manifest.replace(control_totals(read_extracts(extracts)))
    return manifest.read()
