"""Detect partition skew before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

FACTOR_SETTING = "spark.cancelmart.skew.factor"
MIN_ROWS_SETTING = "spark.cancelmart.skew.minRows"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions configured for the session of `df`."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def is_skewed(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether shuffling by `keys` would produce a skewed partition.

    By default, a partition is skewed if it exceeds both twice the mean size and 100,000 rows.
    Rows are counted per target partition, not per key, so the check itself shuffles very little.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(df)
    partition_sizes = df.groupBy(pmod(F.hash(*keys), num_partitions)).count()
    max_rows, total_rows = partition_sizes.agg(F.max("count"), F.sum("count")).first()
    if not total_rows:
        return False
    factor = float(spark.conf.get(FACTOR_SETTING, "2"))
    return max_rows > max(
        factor * total_rows / num_partitions,
        int(spark.conf.get(MIN_ROWS_SETTING, "100000")),
    )
