"""Running totals and lag/lead values over groups that may be too large for one task.

A window sorts each group in a single task. That is the cheapest plan for small groups, so
`OrderedGroups` uses it by default. Skewed data is instead range-partitioned along the sort order
into slices of roughly equal size. Windows run within each slice, and the results are combined with
a one-row summary of the group's other slices. Both strategies give the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from cancelmart.operators.joins import join_on
from cancelmart.operators.skew import is_skewed, get_shuffle_partitions
from cancelmart.storage import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Scan:
    """A window computation over one column of an ordered group.

    Attributes:
        column: the input column.
        over: computes the value from a column over a window of rows or slice summaries.
        summarize: aggregates a slice's input column to one value, given each row's sort key.
        combine: merges the within-slice result with the cross-slice result.
    """

    column: str
    over: Callable[[str, WindowSpec], Column]
    summarize: Callable[[str, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(column: str) -> Scan:
    """Build a scan that sums the preceding rows of the group, giving 0 for the first row."""
    return Scan(
        column,
        over=lambda name, window: coalesce(
            F.sum(name).over(_preceding_frame(window)), lit(0)
        ),
        summarize=lambda name, position: F.sum(name),
        combine=lambda within, across: within + coalesce(across, lit(0)),
    )


def group_sum(column: str) -> Scan:
    """Build a scan that sums the whole group."""
    return Scan(
        column,
        over=lambda name, window: F.sum(name).over(_unbounded_frame(window)),
        summarize=lambda name, position: F.sum(name),
        combine=lambda within, across: coalesce(across, within),
    )


def previous_non_null(column: str) -> Scan:
    """Build a scan that returns the previous non-null value in the group."""
    return Scan(
        column,
        over=lambda name, window: last(name, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarize=lambda name, position: max_by(
            name, _position_if_not_null(name, position)
        ),
        combine=coalesce,
    )


def next_non_null(column: str) -> Scan:
    """Build a scan that returns the next non-null value in the group."""
    return Scan(
        column,
        over=lambda name, window: expr(f"lead(`{name}`) IGNORE NULLS").over(window),
        summarize=lambda name, position: min_by(
            name, _position_if_not_null(name, position)
        ),
        combine=coalesce,
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _position_if_not_null(name: str, position: Column) -> Column:
    return when(col(name).isNotNull(), position)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by the `order` columns, which must have no ties.

    Call `split` once and then `scan` as often as needed; rows may be filtered in between.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def split(self, df: DataFrame, sized_by: DataFrame | None = None) -> DataFrame:
        """Range-partition the rows into slices if the group keys are skewed.

        If given, `sized_by` is checked for skew instead of `df`. It should be cheaper to read and
        have roughly as many rows per key, or more.
        """
        if not is_skewed(df if sized_by is None else sized_by, self.keys):
            return df
        partitioned = df.repartitionByRange(
            get_shuffle_partitions(df), *self.keys, *self.order
        )
        # Range bounds differ between evaluations, so materialize the slice assignment.
        return materialize(partitioned.withColumn(_SLICE_COLUMN, spark_partition_id()))

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per named scan to a DataFrame prepared by `split`."""
        if _SLICE_COLUMN not in df.columns:
            return self._scan_within(df, self.keys, scans)
        slice_keys = [*self.keys, _SLICE_COLUMN]
        within = self._scan_within(df, slice_keys, scans)
        across = broadcast(self._scan_across(df, scans))
        combined = {
            name: scan.combine(col(name), col(f"_across.{name}"))
            for name, scan in scans.items()
        }
        joined = join_on(within, across, slice_keys, "left", nulls_match=True)
        return joined.withColumns(combined).drop("_across")

    def _scan_within(
        self, df: DataFrame, keys: Sequence[str], scans: dict[str, Scan]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        return df.withColumns(
            {name: scan.over(scan.column, window) for name, scan in scans.items()}
        )

    def _scan_across(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Compute the cross-slice results for groups that span multiple slices.

        Only the first and last group of a slice can extend into another slice, so the result has
        at most two rows per slice regardless of the data size.
        """
        position = struct(*self.order)
        summaries = df.groupBy(*self.keys, _SLICE_COLUMN).agg(
            *(
                scan.summarize(scan.column, position).alias(name)
                for name, scan in scans.items()
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        across = struct(
            *(scan.over(name, window).alias(name) for name, scan in scans.items())
        )
        return (
            summaries.withColumns(
                {
                    "_across": across,
                    "_slices": count("*").over(_unbounded_frame(window)),
                }
            )
            .filter(col("_slices") > 1)
            .select(*self.keys, _SLICE_COLUMN, "_across")
        )
