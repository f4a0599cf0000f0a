"""Validate order lines and quarantine invalid ones before they reach the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count

from cancelmart.quality.checks import (
    failed_checks,
    not_null,
    quantity_positive,
    row_status,
    valid_amounts,
)
from cancelmart.quality.verdict import ERROR, WARN
from cancelmart.sources import Sources
from cancelmart.storage import Table, Warehouse

CLEAN_TABLE = "clean_order_lines"
QUARANTINE_TABLE = "quarantined_order_lines"

LINE_CHECKS = (
    not_null("id"),
    not_null("order_number"),
    not_null("product_id_stripped", WARN),
    not_null("quantity"),
    quantity_positive("quantity"),
    *valid_amounts("price", "core_charge", "tax_amount"),
)


def quarantine_invalid_lines(
    lines: DataFrame, clean_table: Table, quarantine_table: Table
) -> None:
    """Write distinct lines with errors to `quarantine_table` and the rest to `clean_table`.

    Both tables include each line's occurrence count, failed checks and highest severity.
    """
    validated_lines = lines.withColumn("severity", row_status(LINE_CHECKS))
    has_error = col("severity") == ERROR
    for table, predicate in ((quarantine_table, has_error), (clean_table, ~has_error)):
        distinct_lines = (
            validated_lines.filter(predicate)
            .groupBy(*validated_lines.columns)
            .agg(count("*").alias("copies"))
        )
        failure_labels = array_join(failed_checks(LINE_CHECKS), ",").alias(
            "failed_checks"
        )
        table.replace(
            distinct_lines.select(*lines.columns, "copies", failure_labels, "severity")
        )


def order_line_quarantine(
    spark: SparkSession, location: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split the order lines into clean and quarantine tables, and return those that failed a check.

    Lines with only warnings are also returned, but stay in the clean table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    clean_table = warehouse.table(CLEAN_TABLE)
    quarantine_table = warehouse.table(QUARANTINE_TABLE)
    quarantine_invalid_lines(
        Sources(spark, location)["order_lines"], clean_table, quarantine_table
    )
    return quarantine_table.read().unionByName(
        clean_table.read().filter(col("severity") == WARN)
    )
