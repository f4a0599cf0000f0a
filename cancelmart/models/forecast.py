"""Forecasts daily cancellations with a linear trend and multiplicative weekly seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from cancelmart.functions.times import day_of
from cancelmart.periods import FORECAST_START
from cancelmart.plans.populations import canceled_orders
from cancelmart.sources import Sources

# Time decay scale: a day's weight drops to 1/2 at this age and to 1/10 at three times this age.
_LOOKBACK_DAYS = 90

# A day's weight is halved at this many Poisson standard deviations from its weekday's median.
_ANOMALY_DEVIATIONS = 3


def forecast_days(counts: DataFrame, horizon_days: int) -> DataFrame:
    """Forecast days 0 to `horizon_days` - 1 for each currency with history before day 0.

    `counts` has `order_currency`, `day` and `actual_count`. Each window partition is bounded by one
    currency's calendar. The full history is fitted by weighted least squares, downweighting older
    days and outliers such as mass cancellations.
    """
    is_history = F.col("day") < 0
    calendar = (
        counts.groupBy("order_currency")
        .agg(F.min("day").alias("day"))
        .filter(is_history)
        .withColumn("day", explode(sequence("day", lit(horizon_days - 1))))
        .join(counts, ["order_currency", "day"], "left")
        .fillna({"actual_count": 0})
        .withColumn("seen", when(is_history, F.col("actual_count")))
    )

    by_currency = Window.partitionBy("order_currency")
    by_weekday = Window.partitionBy("order_currency", pmod("day", 7))
    day = F.col("day").cast("double")
    observed = F.col("seen")
    median = F.median("seen").over(by_weekday)
    age_penalty = (day / _LOOKBACK_DAYS) ** 2
    outlier_penalty = (observed - median) ** 2 / (_ANOMALY_DEVIATIONS**2 * (median + 1))
    weighted = calendar.withColumn(
        "weight", 1 / ((1 + age_penalty) * (1 + outlier_penalty))
    )

    def mean(col: Column, window: WindowSpec = by_currency) -> Column:
        return try_divide(
            F.sum(F.col("weight") * col).over(window), F.sum("weight").over(window)
        )

    # Adding the horizon's variance shrinks the slope when history is short relative to the horizon.
    variance = mean(day**2) - mean(day) ** 2 + horizon_days**2 / 12
    slope = (mean(day * observed) - mean(day) * mean(observed)) / variance
    trend = mean(observed) + slope * (day - mean(day))
    seasonality = coalesce(
        try_divide(mean(observed, by_weekday), mean(observed)), lit(1.0)
    )
    forecast = weighted.withColumn(
        "forecast_count", greatest(trend * seasonality, lit(0.0))
    )
    return forecast.filter(~is_history).drop("seen", "weight")


def cancellation_forecast(
    spark: SparkSession,
    location: str,
    start: date = FORECAST_START,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast daily canceled orders per currency from `start`, alongside the actual counts.

    Only cancellations before `start` are fitted, so comparing the two gives out-of-sample error.
    """
    counts = (
        canceled_orders(Sources(spark, location))
        .filter(F.col("order_currency").isNotNull())
        .groupBy(
            "order_currency", datediff(day_of("updated_ts"), lit(start)).alias("day")
        )
        .agg(count("*").alias("actual_count"))
    )
    return forecast_days(counts, horizon_days).select(
        "order_currency",
        date_add(lit(start), "day").alias("forecast_date"),
        "actual_count",
        "forecast_count",
    )
