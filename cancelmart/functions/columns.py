"""Helpers for writing column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def all_not_null(*columns: str) -> Column:
    """Return true if none of the columns is null."""
    return all_of(col(name).isNotNull() for name in columns)


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def sum_counts(column: ColumnOrName) -> Column:
    """Sum an integer column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))
