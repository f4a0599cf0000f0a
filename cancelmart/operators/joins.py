"""Join helpers that handle skewed keys.

No table is assumed to be small: sellers, storefronts and the catalog all grow with the business.
A side is broadcast only if Spark has checked its size, or if its size is fixed by construction.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when, xxhash64

from cancelmart.functions.columns import all_of, all_not_null
from cancelmart.storage import materialize

FILTER_WORDS_SETTING = "spark.cancelmart.keyFilter.words"

_DIGEST_COLUMN = "_key_digest"


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join on shared key columns, allowing AQE skew handling.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both
    sides come directly from a shuffle and no later step relies on the join's partitioning. Grouping
    a side by the join key breaks the first condition; a downstream join or aggregation on that key
    breaks the second. Adding a hash of the keys to the join condition forces dedicated shuffles, so
    the split is always possible. Use a plain join if the key is unique on both sides.

    Left rows with a null key match nothing unless `nulls_match` is set, yet an outer join would
    send them all to one task. Pass a column as `spread_nulls_by` to salt those rows with it.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"join key {key} is {left_types[key]} and {right_types[key]}"
            )

    digest = left_digest = xxhash64(*keys)
    if spread_nulls_by and not nulls_match:
        left_digest = when(all_not_null(*keys), digest).otherwise(
            xxhash64(spread_nulls_by)
        )
    left = left.withColumn(_DIGEST_COLUMN, left_digest)
    right = right.withColumn(_DIGEST_COLUMN, digest)
    if not nulls_match:
        return left.join(right, [_DIGEST_COLUMN, *keys], how).drop(_DIGEST_COLUMN)

    aliases = {key: f"_right_{key}" for key in (_DIGEST_COLUMN, *keys)}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        _DIGEST_COLUMN, *aliases.values()
    )


def never_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint so that the next join on `df` broadcasts neither side.

    Spark estimates a stored table's size from its compressed file bytes. Millions of keys can be
    estimated at a few MB, and then take hundreds of MB as a hash table on the driver.
    """
    return df.hint("merge")


def left_join_skewed_right(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to a skewed `right` side, whose hot keys Spark can split only in an inner join."""
    left = materialize(left)
    unmatched = join_on(left, right.select(*keys).distinct(), keys, "left_anti")
    return join_on(left, right, keys).unionByName(unmatched, allowMissingColumns=True)


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other`, which may contain duplicate keys."""
    return join_on(df, other.select(*keys).distinct(), keys, "left_semi")


def with_match_flag(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in `other`."""
    other_keys = other.select(*keys).distinct().withColumn(flag_col, lit(True))
    return join_on(df, other_keys, keys, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, treating null as a regular key value.

    A window would give the same result but process each group in a single task.
    """
    totals = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_on(df, totals, keys, "left", nulls_match=True)


class KeyBloomFilter:
    """A Bloom filter that prefilters a large table before a join on all columns of `keys_df`.

    Spark cannot broadcast the left side of a left or anti join, so even the smallest batch would
    make it shuffle the whole table. The filter is a broadcast table of at most FILTER_WORDS_SETTING
    64-bit words, regardless of the key count. The default of 2^20 gives a false positive rate of
    about 3% at 8 million keys, rising beyond that. False positives do not affect the join result.
    """

    def __init__(self, keys_df: DataFrame):
        num_words = int(
            keys_df.sparkSession.conf.get(FILTER_WORDS_SETTING, str(1 << 20))
        )
        digest = f"xxhash64({', '.join(f'`{name}`' for name in keys_df.columns)})"
        word_index = f"pmod({digest} >> 24, {num_words})"
        bitmask = " | ".join(
            f"(1L << int(({digest} >> {shift}) & 63))" for shift in (0, 6, 12, 18)
        )
        self._words = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({bitmask}) AS _bits")
        )
        self._matches = F.expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0")

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return df.join(broadcast(self._words), self._matches, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely absent: the complement of `candidates`."""
        return df.join(broadcast(self._words), self._matches, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
