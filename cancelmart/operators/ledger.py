"""Table-backed state for incremental batch jobs that accept arbitrarily late records.

A streaming state store must evict state behind a watermark or grow without bound, and sends all
rows of a key to one task. A ledger is plain Parquet, so its joins split hot keys like any batch
join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cancelmart.operators.joins import KeyBloomFilter, join_on
from cancelmart.storage import Scratch, Table

# Date column used to skip old files when scanning a ledger.
DAY_COLUMN = "day"


def filter_since_first_day(
    stored: DataFrame, batch: DataFrame, day: Column
) -> DataFrame:
    """Filter `stored` to rows whose DAY_COLUMN is on or after the earliest `day` in `batch`."""
    (first_day,) = batch.agg(F.min(day)).first()
    return stored.filter(col(DAY_COLUMN) >= lit(first_day))


def insert_if_absent(
    batch: DataFrame, ledger: Table, keys: Sequence[str], run: int
) -> DataFrame:
    """Append and return the rows of `batch` whose keys are not yet in `ledger`.

    Idempotent: repeating a run returns the rows it originally inserted. `batch` must be unique on
    `keys`. If it has a DAY_COLUMN, the same key must always have the same day.
    """
    if ledger.has_finished(run) or not ledger.exists():
        ledger.append(batch, run)
        return ledger.read_added(run)
    with Scratch(ledger.spark) as scratch:
        batch, existing = scratch.save(batch), ledger.read()
        if DAY_COLUMN in batch.columns:
            existing = filter_since_first_day(existing, batch, col(DAY_COLUMN))
        existing = KeyBloomFilter(batch.select(*keys)).candidates(
            existing.select(*keys)
        )
        ledger.append(
            join_on(batch, existing, keys, "left_anti", nulls_match=True), run
        )
    return ledger.read_added(run)


def sum_increments(increments: Table, keys: Sequence[str]) -> DataFrame:
    """Sum every non-key column per key, across the increments appended by all runs."""
    df = increments.read()
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)
