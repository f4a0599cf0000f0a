"""Arithmetic on UTC `timestamp_ntz` values. Results are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, lit, make_dt_interval, trunc, unix_micros

from cancelmart.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, matching the tables' timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def as_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def timestamp_literal(value: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal in UTC."""
    return lit(as_utc(value).isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from `start` to `end`, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("bigint")


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date of a timestamp."""
    return as_column(timestamp).cast("date")


def week_of(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a timestamp."""
    return trunc(day_of(timestamp), "week")


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(day_of(timestamp), "month")


def hour_of(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a zoned timestamp, such as a file's modification time, to UTC `timestamp_ntz`."""
    return timestamp_literal(EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(
        timestamp
    )
