"""Upsert into a stored table, rewriting only the affected partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cancelmart.operators.joins import KeyBloomFilter, union_all
from cancelmart.storage import Receipt, Scratch, Table


def upsert(
    updates: DataFrame, table: Table, key: str, month_col: str, run: int | None = None
) -> None:
    """Insert `updates`, which must be unique on `key`, replacing existing rows with the same key.

    The table is partitioned by `month_col`, a non-null date column that never changes for a key.
    Only the affected partitions are read, and few of their unchanged rows are shuffled.
    """
    if table.has_finished(run):
        return
    if not table.exists():
        table.finish(table.write_partitions(updates, col(month_col)), run)
        return
    with Scratch(table.spark) as scratch:
        updates = scratch.save(updates)
        months = [value for (value,) in updates.select(month_col).distinct().collect()]
        stored = table.read().filter(col(month_col).isin(months))
        bloom_filter = KeyBloomFilter(updates.select(key))
        false_positives = bloom_filter.candidates(stored).join(
            updates, key, "left_anti"
        )
        merged = union_all([updates, false_positives, bloom_filter.others(stored)])
        written = table.write_partitions(merged, col(month_col))
    folders = {
        name.rpartition("/")[2]: name
        for name in table.receipt().folders + written.folders
    }
    table.finish(Receipt([*folders.values()], written.schema), run)
