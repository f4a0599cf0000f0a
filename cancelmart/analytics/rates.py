"""Shared cancellation rate aggregates for reports built on `get_placed_orders`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if


def rate_aggregates() -> list[Column]:
    """Return order count, canceled count and rate aggregates. Expects one row per order."""
    order_count = count("*")
    canceled_count = count_if("canceled")
    return [
        order_count.alias("order_count"),
        canceled_count.alias("canceled_count"),
        (canceled_count / order_count).alias("cancel_rate"),
    ]


def pooled_rate() -> Column:
    """Return the overall cancellation rate across groups aggregated with `rate_aggregates`."""
    return F.sum("canceled_count") / F.sum("order_count")
