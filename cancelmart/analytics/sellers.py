"""Cancellation rates, time to cancel and cancellation spikes per seller."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    try_divide,
    unix_date,
    when,
)

from cancelmart.analytics.rates import rate_aggregates
from cancelmart.functions.times import day_of, month_of, seconds_between
from cancelmart.operators.joins import join_on
from cancelmart.operators.percentiles import exact_percentiles
from cancelmart.operators.ranking import most_frequent
from cancelmart.plans.populations import (
    filter_real_sellers,
    get_placed_orders,
    get_reportable_canceled_orders,
)
from cancelmart.sources import Sources


def seller_cancellation_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Compare each seller's monthly cancellation rate with the platform's, and rank the sellers.

    Sellers with the same cancellation count share a rank, so the window runs over distinct counts
    rather than sellers. A month with n cancellations has at most about sqrt(2n) distinct counts.
    """
    sources = Sources(spark, location)
    orders = get_placed_orders(sources["order_feed"], "customer_id", "placed_ts")
    seller_rates = (
        filter_real_sellers(orders, sources)
        .groupBy(month_of("placed_ts").alias("placed_month"), "customer_id")
        .agg(*rate_aggregates())
    )

    rank_keys = ["placed_month", "canceled_count"]
    month_window = Window.partitionBy("placed_month")
    cumulative_sellers = F.sum("sellers").over(
        month_window.orderBy(desc("canceled_count"))
    )
    month_canceled = F.sum(col("canceled_count") * col("sellers")).over(month_window)
    ranks = (
        seller_rates.groupBy(*rank_keys)
        .agg(count("*").alias("sellers"), F.sum("order_count").alias("orders"))
        .select(
            *rank_keys,
            (month_canceled / F.sum("orders").over(month_window)).alias(
                "platform_rate"
            ),
            (cumulative_sellers - col("sellers") + 1).alias("canceled_rank"),
        )
    )
    return join_on(seller_rates, ranks, rank_keys, "left", nulls_match=True)


def time_to_cancel_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Compute each seller's exact p50, p90, p99 and mean seconds from placement to cancellation.

    Cancellations timestamped before placement are counted in `backdated_count` and excluded from
    the statistics.
    """
    is_chronological = col("updated_ts") >= col("placed_ts")
    duration = when(is_chronological, seconds_between("placed_ts", "updated_ts")).alias(
        "wait"
    )
    histogram = (
        get_reportable_canceled_orders(Sources(spark, location))
        .groupBy("customer_id", duration)
        .count()
    )
    is_backdated = col("wait").isNull()
    order_count = col("count")
    seller_stats = exact_percentiles(
        histogram,
        ["customer_id"],
        value="wait",
        count="count",
        percents={"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99},
        sums={
            "order_count": when(is_backdated, 0).otherwise(order_count),
            "backdated_count": when(is_backdated, order_count).otherwise(0),
            "seconds": col("wait") * order_count,
        },
    )
    mean_seconds = try_divide("seconds", "order_count")
    return seller_stats.withColumn("mean_seconds", mean_seconds).drop("seconds")


def seller_cancellation_spikes(
    spark: SparkSession,
    location: str,
    baseline_days: int = 28,
    min_orders: int = 3,
    min_lift: int = 3,
) -> DataFrame:
    """Find days on which a seller's cancellations exceed `min_lift` times its trailing daily mean.

    The mean covers the preceding `baseline_days` calendar days. Days with fewer than `min_orders`
    cancellations are never reported.
    """
    daily_counts = (
        get_reportable_canceled_orders(Sources(spark, location))
        .groupBy(
            "customer_id", day_of("updated_ts").alias("cancel_date"), "cancel_reason"
        )
        .count()
        .groupBy("customer_id", "cancel_date")
        .agg(
            F.sum("count").alias("order_count"),
            most_frequent("cancel_reason", "count").alias("top_reason"),
        )
    )
    seller_window = Window.partitionBy("customer_id").orderBy(unix_date("cancel_date"))
    prior_count = F.sum("order_count").over(
        seller_window.rangeBetween(-baseline_days, -1)
    )
    projected_count = col("order_count") * baseline_days
    return (
        daily_counts.withColumn("prior_count", coalesce(prior_count, lit(0)))
        .filter(col("order_count") >= min_orders)
        .filter(projected_count > col("prior_count") * min_lift)
        .withColumn("lift", try_divide(projected_count, "prior_count"))
        .select(
            "customer_id",
            "cancel_date",
            "order_count",
            "prior_count",
            "lift",
            "top_reason",
        )
    )
