"""Source freshness checks: verify that sources are non-empty and recently loaded."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from cancelmart.functions.times import (
    SECONDS_PER_HOUR,
    to_utc_ntz,
    timestamp_literal,
    seconds_between,
    utc_now,
)
from cancelmart.operators.joins import union_all
from cancelmart.periods import SNAPSHOT_TIME
from cancelmart.quality.verdict import ERROR, PASS, WARN, record_results
from cancelmart.sources import Sources
from cancelmart.sources.schemas import SCHEMAS
from cancelmart.storage import Warehouse

FRESHNESS_TABLE = "source_freshness"
FILE_FRESHNESS_TABLE = "source_file_freshness"


@dataclass(frozen=True)
class FreshnessThresholds:
    """Warning and error thresholds, in whole hours since a table's last load."""

    warn_after_hours: int
    error_after_hours: int

    def __post_init__(self) -> None:
        if not 1 <= self.warn_after_hours <= self.error_after_hours:
            raise ValueError(f"limits must be at least an hour and warn first: {self}")

    def status(self, age_seconds: Column) -> Column:
        """Return the status for an age. An age equal to a threshold is within it; null is an error."""
        return (
            when(age_seconds <= self.warn_after_hours * SECONDS_PER_HOUR, PASS)
            .when(age_seconds <= self.error_after_hours * SECONDS_PER_HOUR, WARN)
            .otherwise(ERROR)
        )


HOURLY = FreshnessThresholds(warn_after_hours=2, error_after_hours=4)
DAILY = FreshnessThresholds(warn_after_hours=24, error_after_hours=48)

LOOKUP_THRESHOLDS = {
    "order_checkouts": HOURLY,
    "sellers": HOURLY,
    "dealer_accounts": HOURLY,
    "oem_brands": DAILY,
}
SOURCE_THRESHOLDS = {"order_feed": HOURLY, "order_extras": HOURLY, **LOOKUP_THRESHOLDS}


def get_file_modification_times(df: DataFrame) -> DataFrame:
    """Return each row's file modification time as `loaded_at`. Requires a file-based source."""
    return df.select(to_utc_ntz("_metadata.file_modification_time").alias("loaded_at"))


def check_freshness(
    table_name: str, df: DataFrame, limits: FreshnessThresholds, now: datetime
) -> DataFrame:
    """Return one row with a table's row count, the age of its latest `loaded_at`, and its status."""
    stats = df.agg(
        count("*").alias("row_count"), F.max("loaded_at").alias("newest_loaded_at")
    )
    age_seconds = seconds_between("newest_loaded_at", timestamp_literal(now))
    return stats.select(
        lit(table_name).alias("source_table"),
        "row_count",
        (col("row_count") > 0).alias("not_empty"),
        "newest_loaded_at",
        age_seconds.alias("age_seconds"),
        lit(limits.warn_after_hours).alias("warn_after_hours"),
        lit(limits.error_after_hours).alias("error_after_hours"),
        limits.status(age_seconds).alias("status"),
    )


def check_source_freshness(
    sources: Sources,
    limits: Mapping[str, FreshnessThresholds],
    now: datetime,
    *,
    by_files: bool = False,
) -> DataFrame:
    """Return one freshness result per table in `limits`, which may include tables no job reads.

    Freshness is based on the `loaded_at` column in the table's schema. File modification times are
    used instead if there is no such column or `by_files` is set.
    """
    results = []
    for name, thresholds in limits.items():
        use_loaded_at = (
            not by_files and name in SCHEMAS and "loaded_at" in SCHEMAS[name].names
        )
        df = (
            sources[name]
            if use_loaded_at
            else get_file_modification_times(sources.as_stored(name))
        )
        results.append(check_freshness(name, df, thresholds, now))
    return union_all(results)


def source_freshness(
    spark: SparkSession,
    location: str,
    warehouse_dir: str | None = None,
    limits: Mapping[str, FreshnessThresholds] = SOURCE_THRESHOLDS,
    now: datetime = SNAPSHOT_TIME,
    strict: bool = False,
) -> DataFrame:
    """Check each source's freshness by its latest load timestamp; store and return the results.

    Ages are measured at `now`, which defaults to the end of the reporting period; the scheduled
    refresh uses the current time. Errors are logged, and raised if `strict`.
    """
    results = check_source_freshness(Sources(spark, location), limits, now)
    return record_results(
        results, Warehouse(spark, warehouse_dir).table(FRESHNESS_TABLE)
    ).outcome(strict)


def source_file_freshness(
    spark: SparkSession,
    location: str,
    warehouse_dir: str | None = None,
    limits: Mapping[str, FreshnessThresholds] = LOOKUP_THRESHOLDS,
    now: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check each lookup table's freshness by its latest data file; store and return the results.

    `now` defaults to the current time. Errors are logged, and raised if `strict`.
    """
    results = check_source_freshness(
        Sources(spark, location), limits, now or utc_now(), by_files=True
    )
    return record_results(
        results, Warehouse(spark, warehouse_dir).table(FILE_FRESHNESS_TABLE)
    ).outcome(strict)
