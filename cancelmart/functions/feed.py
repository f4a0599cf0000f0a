"""Record filters and export sort keys for the two order feeds."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    nullif,
    regexp_replace,
    struct,
    trim,
    when,
)

from cancelmart.functions.times import timestamp_literal

CANCELED = "Canceled"
ACTIVE_STATUSES = ("Placed", "Processing", "On Hold", "Shipped", "Completed")
BACK_OFFICE = "ERP"
PARTITION_COLUMNS = ("partition_0", "partition_1", "partition_2")
SOURCE_COLUMNS = ("order_initial_source", "order_final_source")


def partition_ordinal() -> Column:
    """Concatenate the export's year, month and day partitions into an integer, such as 20240305.

    Missing and malformed values yield null, so one bad partition directory cannot fail a load.
    """
    digits = concat(*PARTITION_COLUMNS)
    return when(digits.rlike(r"\A[0-9]{1,18}\z"), digits.try_cast("bigint"))


def padded_partitions() -> dict[str, Column]:
    """Return the month and day partition columns with single digits zero-padded."""
    return {
        name: regexp_replace(name, r"\A[0-9]\z", "0$0")
        for name in PARTITION_COLUMNS[1:]
    }


def export_sort_keys(id_column: str) -> list[Column]:
    """Return sort keys that put the earliest exported record first; `id_column` breaks ties."""
    return [
        partition_ordinal().asc_nulls_last(),
        col("updated_ts").asc_nulls_last(),
        col(id_column).asc(),
    ]


def export_sort_struct(id_column: str) -> Column:
    """Return `export_sort_keys` as a struct for `min`, with null flags so that nulls sort last."""
    ordinal = partition_ordinal()
    updated_ts = col("updated_ts")
    return struct(ordinal.isNull(), ordinal, updated_ts.isNull(), updated_ts, id_column)


def has_non_back_office_source() -> Column:
    """Return true if either source column is non-null and is not a dealer's back office.

    Otherwise the result is false or null: a null source does not imply a platform order.
    """
    initial_source, final_source = (col(name) for name in SOURCE_COLUMNS)
    return (initial_source != BACK_OFFICE) | (final_source != BACK_OFFICE)


def is_platform_record() -> Column:
    """Return true if the record, from either feed, is for an order placed on the platform."""
    return col("placed_ts").isNotNull() & has_non_back_office_source()


def has_canceled_status() -> Column:
    """Return true if the status is exactly 'Canceled'; other spellings do not match."""
    return col("order_status") == CANCELED


def is_cancellation() -> Column:
    """Return true if an order feed record cancels a platform order and has an update timestamp."""
    return has_canceled_status() & col("updated_ts").isNotNull() & is_platform_record()


def loaded_between(start: datetime | None, end: datetime | None) -> Column:
    """Return true if `loaded_at` is in [`start`, `end`). None leaves that side unbounded."""
    in_range = lit(True)
    if start:
        in_range &= col("loaded_at") >= timestamp_literal(start)
    if end:
        in_range &= col("loaded_at") < timestamp_literal(end)
    return in_range


def normalized_reason() -> Column:
    """Return the trimmed, lowercased cancellation reason, or null if it is missing or blank."""
    return nullif(lower(trim("cancel_reason")), lit(""))
