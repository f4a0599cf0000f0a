"""Order-level audits for report exclusions and subtotal mismatches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from cancelmart.functions.money import TOTAL_TYPE, line_value, sum_amounts, zero_if_null
from cancelmart.operators.joins import join_on
from cancelmart.plans.populations import (
    canceled_orders,
    identified_lines,
    join_order_lines,
)
from cancelmart.sources import Sources
from cancelmart.storage import materialize


def excluded_orders_audit(spark: SparkSession, location: str) -> DataFrame:
    """List the canceled orders excluded from the report, each with the first applicable reason.

    The report drops them silently. Every canceled order appears in either the report or this audit.
    """
    sources = Sources(spark, location)
    sellers = (
        sources["sellers"]
        .groupBy(col("id").alias("customer_id"))
        .agg(
            count("is_test_account").alias("flagged_rows"),
            count_if(col("is_test_account") == 0).alias("real_rows"),
        )
    )
    line_counts = (
        identified_lines(sources).groupBy("order_number").agg(count("*").alias("lines"))
    )
    reason = (
        when(col("flagged_rows").isNull(), "unknown_seller")
        .when(col("flagged_rows") == 0, "unflagged_account")
        .when(col("real_rows") == 0, "test_account")
        .when(col("lines").isNull(), "no_lines")
    )
    orders = canceled_orders(sources).join(line_counts, "order_number", "left")
    return (
        join_on(orders, sellers, ["customer_id"], "left")
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .select(
            "order_number", "customer_id", "order_currency", "total_amount", "reason"
        )
    )


def subtotal_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """List the canceled orders whose subtotal cannot be reconciled with their order lines.

    `finding` is the first failed check: no lines, no subtotal, a line without price or quantity, or
    a nonzero `difference` between the subtotal and the line total.
    """
    sources = Sources(spark, location)
    orders = materialize(
        canceled_orders(sources).select("order_number", "subtotal_amount")
    )
    totals = (
        join_order_lines(orders, sources)
        .groupBy("order_number")
        .agg(
            count("*").alias("line_count"),
            count(line_value()).alias("priced_lines"),
            sum_amounts(line_value()).alias("line_total"),
        )
    )
    line_total = zero_if_null("line_total").cast(TOTAL_TYPE)
    difference = (col("subtotal_amount") - line_total).cast(TOTAL_TYPE)
    finding = (
        when(col("line_count").isNull(), "no_lines")
        .when(col("subtotal_amount").isNull(), "no_subtotal")
        .when(col("priced_lines") < col("line_count"), "incomplete_line")
        .when(difference != 0, "mismatch")
    )
    return (
        orders.join(totals, "order_number", "left")
        .filter(finding.isNotNull())
        .select(
            *orders.columns,
            coalesce("line_count", lit(0)).alias("line_count"),
            line_total.alias("line_total"),
            difference.alias("difference"),
            finding.alias("finding"),
        )
    )
