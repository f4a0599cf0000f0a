"""Arrival lag and freshness breaches for the two feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lead, lit, when

from cancelmart.functions.times import (
    SECONDS_PER_HOUR,
    day_of,
    hour_of,
    timestamp_literal,
    seconds_between,
)
from cancelmart.operators.joins import semi_join, union_all
from cancelmart.operators.percentiles import exact_percentiles
from cancelmart.periods import SNAPSHOT_TIME
from cancelmart.quality.freshness import HOURLY, FreshnessThresholds
from cancelmart.quality.verdict import PASS
from cancelmart.sources import Sources
from cancelmart.sources.schemas import FEED_RECORD_IDS
from cancelmart.storage import materialize


def _deliveries(sources: Sources, *columns: str) -> DataFrame:
    """Union both feeds with `feed_name` and `record_id` columns, keeping duplicates."""
    return union_all(
        sources[name].selectExpr(
            f"'{name}' AS feed_name", f"{id_column} AS record_id", *columns
        )
        for name, id_column in FEED_RECORD_IDS.items()
    )


def feed_arrival_lag(
    spark: SparkSession, location: str, late_after_hours: int = 24
) -> DataFrame:
    """Measure the lag in seconds between record update and load, per feed and day.

    The tail shows how much an insert-only load can miss. All percentiles are exact.
    """
    records = (
        _deliveries(Sources(spark, location), "updated_ts", "loaded_at")
        .filter(col("updated_ts").isNotNull())
        .distinct()
    )
    lags = records.select(
        "feed_name",
        day_of("updated_ts").alias("update_date"),
        seconds_between("updated_ts", "loaded_at").alias("lag"),
    )
    group_keys = ["feed_name", "update_date"]
    histogram = lags.groupBy(*group_keys, "lag").count()
    is_late = col("lag") > late_after_hours * SECONDS_PER_HOUR
    return exact_percentiles(
        histogram,
        group_keys,
        value="lag",
        count="count",
        percents={"median_lag": 50, "p95_lag": 95, "max_lag": 100},
        sums={
            "record_count": col("count"),
            "late_count": when(is_late, col("count")).otherwise(0),
        },
    )


def freshness_breach_history(
    spark: SparkSession,
    location: str,
    limits: FreshnessThresholds = HOURLY,
    until: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """List each feed's load gaps before `until` that exceeded the freshness thresholds.

    `rows_after` counts the records in the load that ended the gap.
    """
    loads = _deliveries(Sources(spark, location).as_of(until), "loaded_at")
    # Thresholds are at least an hour, so only each hour's first and last load can bound a breach.
    hourly_loads = loads.groupBy("feed_name", hour_of("loaded_at")).agg(
        F.min("loaded_at").alias("first_load"), F.max("loaded_at").alias("gap_start")
    )
    next_load = lead("first_load").over(
        Window.partitionBy("feed_name").orderBy("first_load")
    )
    breaches = materialize(
        hourly_loads.select(
            "feed_name",
            "gap_start",
            coalesce(next_load, timestamp_literal(until)).alias("gap_end"),
        )
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .withColumn("status", limits.status(col("gap_seconds")))
        .filter(col("status") != PASS)
    )

    join_keys = ["feed_name", "gap_end"]
    backlogs = (
        semi_join(loads.withColumnRenamed("loaded_at", "gap_end"), breaches, join_keys)
        .groupBy(*join_keys)
        .agg(count_distinct("record_id").alias("rows_after"))
    )
    return breaches.join(backlogs, join_keys, "left").select(
        *breaches.columns, coalesce("rows_after", lit(0)).alias("rows_after")
    )
