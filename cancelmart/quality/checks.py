"""Define and evaluate declarative data quality checks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    sort_array,
    when,
)

from cancelmart.operators.joins import union_all
from cancelmart.quality.verdict import ERROR, PASS, WARN

_NOT_EMPTY = "not_empty"
_UNIQUE = "unique"


@dataclass(frozen=True)
class Check:
    """A data quality check on a single column.

    `rule` maps the column to a predicate that is true for failing rows. It is None for table-level
    checks.
    """

    name: str
    column: str
    severity: str = ERROR
    rule: Callable[[Column], Column] | None = None

    def __post_init__(self) -> None:
        if self.severity not in (WARN, ERROR):
            raise ValueError(f"severity must be {WARN} or {ERROR}, not {self.severity}")

    def fails(self) -> Column:
        """Return a predicate that is true for failing rows and false or null otherwise."""
        if self.rule is None:
            raise ValueError(f"{self.name} checks a whole table, not single rows")
        return self.rule(col(self.column))


def not_empty(severity: str = ERROR) -> Check:
    """Require at least one row. An empty table counts as one failure."""
    return Check(_NOT_EMPTY, "*", severity)


def unique(column: str, severity: str = ERROR) -> Check:
    """Require unique values. Each duplicated value counts as one failure; nulls pass."""
    return Check(_UNIQUE, column, severity)


def not_null(column: str, severity: str = ERROR) -> Check:
    """Require non-null values. This is the only check that fails on nulls."""
    return Check("not_null", column, severity, lambda value: value.isNull())


def accepted_values(column: str, values: Sequence[str], severity: str = ERROR) -> Check:
    """Require each value to exactly match one of `values`."""
    return Check(
        "accepted_values", column, severity, lambda value: ~value.isin(*values)
    )


def amount_non_negative(column: str, severity: str = ERROR) -> Check:
    """Require non-negative amounts."""
    return Check("amount_non_negative", column, severity, lambda value: value < 0)


def quantity_positive(column: str, severity: str = ERROR) -> Check:
    """Require quantities greater than zero."""
    return Check("quantity_positive", column, severity, lambda value: value <= 0)


def valid_amounts(*columns: str) -> list[Check]:
    """Require each column to be non-null and non-negative."""
    return [
        make_check(column)
        for column in columns
        for make_check in (not_null, amount_non_negative)
    ]


def evaluate_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its failure count and `status` (pass, or the check's severity).

    Checks share a single scan that does not shuffle the input rows, except for uniqueness checks,
    which each group by their own column.
    """
    single_scan_checks = [check for check in checks if check.name != _UNIQUE]
    results = [_count_failures(df, single_scan_checks)] if single_scan_checks else []
    for check in checks:
        if check.name == _UNIQUE:
            grouped = df.filter(col(check.column).isNotNull()).groupBy(check.column)
            results.append(
                _count_failures(grouped.agg(count("*").alias("_copies")), [check])
            )
    status = when(col("failures") == 0, PASS).otherwise(col("severity"))
    return union_all(results).withColumn("status", status)


def _check_metadata_columns(checks: Sequence[Check]) -> dict[str, Column]:
    return {
        "check_name": lit([check.name for check in checks]),
        "column_name": lit([check.column for check in checks]),
        "severity": lit([check.severity for check in checks]),
    }


def _count_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    aggregated = df.agg(
        *(
            values.alias(name)
            for name, values in _check_metadata_columns(checks).items()
        ),
        array(*map(_failure_count_expr, checks)).alias("failures"),
    )
    return aggregated.select(inline(arrays_zip(*aggregated.columns)))


def _failure_count_expr(check: Check) -> Column:
    if check.name == _NOT_EMPTY:
        return (count("*") == 0).cast("bigint")
    if check.name == _UNIQUE:
        return count_if(col("_copies") > 1)
    return count_if(check.fails())


def count_failures_by_key(
    df: DataFrame, checks: Sequence[Check], keys: Sequence[str]
) -> DataFrame:
    """Count row-level check failures per key and check."""
    checks = [check for check in checks if check.rule]
    failed_indices = array(
        *(when(check.fails(), index) for index, check in enumerate(checks))
    )
    counts = df.select(*keys, explode(array_compact(failed_indices)).alias("place"))
    counts = counts.groupBy(*keys, "place").agg(count("*").alias("failures"))
    metadata_columns = (
        get(values, "place").alias(name)
        for name, values in _check_metadata_columns(checks).items()
    )
    return counts.select(*keys, *metadata_columns, "failures")


def failed_checks(checks: Sequence[Check]) -> Column:
    """Return each row's failed row-level checks as a sorted array of 'column:check' labels."""
    labels = (when(check.fails(), f"{check.column}:{check.name}") for check in checks)
    return sort_array(array_compact(array(*labels)))


def row_status(checks: Sequence[Check]) -> Column:
    """Return the highest severity among each row's failed row-level checks, or pass."""
    errors_first = sorted(checks, key=lambda check: check.severity != ERROR)
    severities = (when(check.fails(), check.severity) for check in errors_first)
    return coalesce(*severities, lit(PASS))
