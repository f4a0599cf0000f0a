"""Ranking and top-N selection within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, when

from cancelmart.functions.columns import ColumnOrName


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per key, ranked from 1 in `rank_col`. Null is a regular key value.

    Spark applies a window group limit both before and after the shuffle (for `n` up to
    spark.sql.optimizer.windowGroupLimitThreshold), so each input partition shuffles at most `n`
    rows per group, regardless of the group's size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate to the first row per key. `order_by` should break ties between distinct rows."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate pre-counted values to their non-null mode, breaking ties by the smallest value."""
    return min_by(
        value_col, when(col(value_col).isNotNull(), struct(-col(count_col), value_col))
    )
