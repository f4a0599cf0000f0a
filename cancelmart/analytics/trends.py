"""Cancellation trends. Window functions run over daily or monthly aggregates, never over orders."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    make_dt_interval,
    month,
    try_divide,
    unix_date,
    year,
)

from cancelmart.functions.feed import normalized_reason
from cancelmart.functions.money import sum_amounts
from cancelmart.functions.times import day_of, timestamp_literal, month_of, week_of
from cancelmart.operators.joins import join_on
from cancelmart.operators.ranking import most_frequent
from cancelmart.periods import SNAPSHOT_TIME
from cancelmart.plans.populations import (
    filter_real_sellers,
    get_placed_orders,
    get_reportable_canceled_orders,
)
from cancelmart.sources import Sources

# An hour, a day, a week and thirty days.
COHORT_HORIZON_HOURS = (1, 24, 168, 720)


def daily_cancellation_trend(spark: SparkSession, location: str) -> DataFrame:
    """Compute daily, rolling 7-day and month-to-date cancellation totals per currency.

    Test accounts are excluded. Days without cancellations have no row, but still count toward the
    7-day window.
    """
    daily_totals = (
        get_reportable_canceled_orders(Sources(spark, location))
        .groupBy("order_currency", day_of("updated_ts").alias("cancel_date"))
        .agg(
            count("*").alias("order_count"),
            sum_amounts("total_amount").alias("canceled_amount"),
        )
    )
    week_window = Window.partitionBy("order_currency").orderBy(unix_date("cancel_date"))
    week_window = week_window.rangeBetween(-6, 0)
    month_window = Window.partitionBy(
        "order_currency", month_of("cancel_date")
    ).orderBy("cancel_date")
    return daily_totals.withColumns(
        {
            "orders_7d": F.sum("order_count").over(week_window),
            "amount_7d": F.sum("canceled_amount").over(week_window),
            "amount_month_to_date": F.sum("canceled_amount").over(month_window),
        }
    )


def cancel_reason_mix(spark: SparkSession, location: str) -> DataFrame:
    """Compute each reason's monthly share of cancellations, change in share and top substatus.

    Reasons are compared ignoring case and surrounding whitespace. `share_change` is relative to the
    previous calendar month, and is null if that month had no cancellations.
    """
    reason = coalesce(normalized_reason(), lit("unknown")).alias("reason")
    reason_counts = (
        get_reportable_canceled_orders(Sources(spark, location))
        .groupBy(
            month_of("updated_ts").alias("cancel_month"), reason, "order_substatus"
        )
        .count()
        .groupBy("cancel_month", "reason")
        .agg(
            F.sum("count").alias("order_count"),
            most_frequent("order_substatus", "count").alias("top_substatus"),
        )
    )

    month_index = year("cancel_month") * 12 + month("cancel_month")
    prev_month_window = (
        Window.partitionBy("reason").orderBy(month_index).rangeBetween(-1, -1)
    )
    prev_month_count = coalesce(F.sum("order_count").over(prev_month_window), lit(0))
    month_totals = reason_counts.groupBy("cancel_month").agg(
        F.sum("order_count").alias("month_orders")
    )
    prev_month_totals = month_totals.select(
        add_months("cancel_month", 1).alias("cancel_month"),
        col("month_orders").alias("month_before_orders"),
    )
    reason_mix = reason_counts.withColumn("orders_before", prev_month_count)
    for totals in (month_totals, prev_month_totals):
        reason_mix = join_on(
            reason_mix, totals, ["cancel_month"], "left", nulls_match=True
        )

    share = col("order_count") / col("month_orders")
    return reason_mix.select(
        "cancel_month",
        "reason",
        "order_count",
        share.alias("order_share"),
        (share - col("orders_before") / col("month_before_orders")).alias(
            "share_change"
        ),
        "top_substatus",
    )


def cancellation_cohorts(
    spark: SparkSession,
    location: str,
    horizon_hours: Sequence[int] = COHORT_HORIZON_HOURS,
    observed_until: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Compute the share of orders canceled within each horizon, by placement week cohort.

    An order is eligible for a horizon only if that horizon has elapsed by `observed_until`;
    otherwise, rates for recent weeks would be understated.
    """
    sources = Sources(spark, location)
    orders = get_placed_orders(sources["order_feed"], "customer_id", "placed_ts")
    horizon_end = col("placed_ts") + make_dt_interval(hours="horizon_hours")
    is_eligible = horizon_end <= timestamp_literal(observed_until)
    return (
        filter_real_sellers(orders, sources)
        .withColumn("horizon_hours", explode(lit(list(horizon_hours))))
        .groupBy(week_of("placed_ts").alias("placed_week"), "horizon_hours")
        .agg(
            count_if(is_eligible).alias("eligible_count"),
            count_if(is_eligible & (col("canceled_ts") <= horizon_end)).alias(
                "canceled_count"
            ),
        )
        .withColumn("cancel_rate", try_divide("canceled_count", "eligible_count"))
    )
