"""Exact money arithmetic. Amounts use decimal types end to end."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from cancelmart.functions.columns import ColumnOrName

AMOUNT_TYPE = "decimal(19,2)"
TOTAL_TYPE = "decimal(38,2)"


def zero_if_null(amount: ColumnOrName) -> Column:
    """Return the amount, or 0.00 if it is null."""
    return coalesce(amount, lit(0).cast(AMOUNT_TYPE))


def sum_amounts(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts, returning 0.00 if there are none."""
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def line_value() -> Column:
    """Return an order line's unit price times its quantity, or null if either is null."""
    return col("price") * col("quantity")
