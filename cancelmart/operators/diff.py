"""Differences between two versions of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    greatest,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

# By default, to_json truncates timestamps to milliseconds.
_FULL_PRECISION_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def union_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union two versions of a table, adding an `is_new` flag to identify each row's version."""
    return old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )


def symmetric_difference(versions: DataFrame) -> DataFrame:
    """Return the distinct rows from `union_versions` that appear in only one version."""
    return (
        versions.groupBy(*versions.drop("is_new").columns)
        .agg(bool_or("is_new").alias("is_new"), bool_or(~col("is_new")).alias("is_old"))
        .filter(col("is_new") != col("is_old"))
        .drop("is_old")
    )


def find_changed_keys(versions: DataFrame, key: str) -> DataFrame:
    """Return one row per key from `union_versions` whose rows or duplicate counts changed.

    Rows are compared by their SHA-256 digest, so the shuffle carries 32 bytes per row instead of
    the full row.
    """
    row_json = to_json(
        struct(*versions.drop("is_new").columns), _FULL_PRECISION_OPTIONS
    )
    row_counts = versions.groupBy(key, unhex(sha2(row_json, 256)).alias("digest")).agg(
        count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
    )
    count_delta = col("new") - col("old")
    key_counts = row_counts.groupBy(key).agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        F.sum(greatest(-count_delta, lit(0))).alias("rows_removed"),
        F.sum(greatest(count_delta, lit(0))).alias("rows_added"),
    )
    change_type = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return key_counts.filter(col("rows_removed") + col("rows_added") > 0).select(
        key,
        change_type.alias("change_type"),
        "old_rows",
        "new_rows",
        "rows_removed",
        "rows_added",
    )
