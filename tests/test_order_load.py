"""Tests for order feed deduplication and late-arriving records in the insert-only load."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from cancelmart.functions.feed import PARTITION_COLUMNS, partition_ordinal
from cancelmart.plans.backfill import backfill_fees
from cancelmart.plans.compaction import compact_orders, summarize_monthly_files
from cancelmart.plans.orders import build_orders, load_orders, find_new_orders
from cancelmart.quality.verdict import QualityError
from tests.rows import extra, record
from tests.support import Stopped, assert_same_rows, stopping_at, values

FEBRUARY = datetime(2024, 2, 1)
MARCH = datetime(2024, 3, 1)
LATE = {"loaded_at": "2024-02-15 00:00"}


def test_partition_ordinal_is_null_unless_numeric(spark):
    expected = {
        ("2024", "03", "05"): 20240305,
        ("2024", "1", "12"): 2024112,
        ("2024", "11", "2"): 2024112,
        ("9" * 16, "9", "9"): 10**18 - 1,
        ("9" * 16, "9", "99"): None,
        ("2024", None, "05"): None,
        ("2024", "xx", "05"): None,
        ("2024", "03", "5\n"): None,
        ("-2024", "03", "05"): None,
        ("", "", ""): None,
    }
    partitions = spark.createDataFrame(list(expected), PARTITION_COLUMNS)
    result = partitions.select("*", partition_ordinal()).collect()
    assert {row[:3]: row[3] for row in result} == expected


def test_record_requires_a_non_null_source_other_than_erp(inputs):
    pairs = [
        (first, last) for first in ("ERP", "WEB", None) for last in ("ERP", "WEB", None)
    ]
    feed = [
        record(
            number,
            f"{first}>{last}",
            order_initial_source=first,
            order_final_source=last,
        )
        for number, (first, last) in enumerate(pairs)
    ]
    loaded = values(build_orders(inputs(order_feed=feed)), "order_number")
    assert loaded == ["ERP>WEB", "None>WEB", "WEB>ERP", "WEB>None", "WEB>WEB"]


def test_deduplication_keeps_first_cancellation_by_partition_time_and_record_number(
    inputs,
):
    feed = [
        record(1, "export", partition_2="11", updated_ts="2024-01-10 08:30"),
        record(2, "export", cancel_reason="first"),
        record(3, "time", updated_ts="2024-01-10 09:30"),
        record(4, "time", cancel_reason="first"),
        record(6, "tie"),
        record(5, "tie", cancel_reason="first"),
        record(7, "unknown export", partition_1=None),
        record(8, "unknown export", cancel_reason="first"),
        record(9, "filtered", order_status="Placed"),
        record(10, "filtered", order_status="canceled"),
        record(11, "filtered", placed_ts=None),
        record(12, "filtered", updated_ts=None),
        record(13, "filtered", partition_2="20", cancel_reason="first"),
    ]
    assert (
        values(build_orders(inputs(order_feed=feed)), "cancel_reason") == ["first"] * 5
    )


def test_fees_use_first_extras_record_even_if_it_predates_cancellation(inputs):
    sources = inputs(
        order_feed=[record(1, "A"), record(2, "B"), record(3, "C"), record(4, None)],
        order_extras=[
            extra(1, "A", "0.00"),
            extra(2, "A", "2.00", partition_2="01"),
            extra(3, "B", "9.00", updated_ts=None),
            extra(4, "B", "3.00"),
            extra(5, None, "9.00"),
        ],
    )
    assert values(build_orders(sources), "order_number", "retail_delivery_fee") == [
        (None, None),
        ("A", Decimal("2.00")),
        ("B", Decimal("3.00")),
        ("C", None),
    ]


@pytest.fixture
def late_arrivals(inputs):
    """Order A loads in January; an earlier record for A, its fee and order B arrive in February."""
    return inputs(
        order_feed=[
            record(1, "A", cancel_reason="stored"),
            record(2, "A", cancel_reason="earlier", partition_2="01", **LATE),
            record(3, "B", cancel_reason="new", **LATE),
        ],
        order_extras=[extra(1, "A", **LATE), extra(2, "B")],
    )


def test_existing_orders_are_not_updated_until_full_refresh(late_arrivals, warehouse):
    table = warehouse.table("orders")
    columns = ("cancel_reason", "retail_delivery_fee")
    load_orders(late_arrivals.as_of(FEBRUARY), table)
    load_orders(late_arrivals, table)
    assert values(table.read(), *columns, "run_number") == [
        ("new", 1, 2),
        ("stored", None, 1),
    ]
    load_orders(late_arrivals, table, full_refresh=True)
    assert values(table.read(), *columns) == [("earlier", 1), ("new", 1)]


def test_interrupted_load_is_retried_with_same_run_number(late_arrivals, warehouse):
    table = warehouse.table("orders")
    load_orders(late_arrivals.as_of(FEBRUARY), table)
    with stopping_at("orders"), pytest.raises(Stopped):
        load_orders(late_arrivals.as_of(MARCH), table)
    assert load_orders(late_arrivals.as_of(MARCH), table) == 2
    assert values(table.read(), "order_number") == ["A", "B"]


def test_late_arriving_record_with_old_load_timestamp_is_inserted(inputs, warehouse):
    table = warehouse.table("orders")
    existing = [record(5, "A")]
    cutoff = MARCH.replace(tzinfo=timezone(timedelta(hours=2)))
    load_orders(inputs(order_feed=existing).as_of(cutoff), table)
    sources = inputs(
        order_feed=[*existing, record(1, "held", loaded_at="2024-01-02 00:00")]
    )
    assert values(find_new_orders(sources, table), "order_number") == ["held"]
    load_orders(sources.as_of(MARCH), table)
    assert values(table.read(), "order_number", "run_number") == [("A", 1), ("held", 2)]


def test_strict_load_rejects_entire_batch_and_reports_invalid_records(
    inputs, warehouse
):
    table = warehouse.table("orders")
    valid_records = [
        record(1, "A", partition_1="1"),
        record(2, "B", partition_1=None),
        record(3, "C", partition_1="xx", order_status="Placed"),
    ]
    load_orders(inputs(order_feed=valid_records), table, strict_partitions=True)
    invalid_sources = inputs(
        order_feed=[
            *valid_records,
            record(4, "D"),
            *[record(5, "A", partition_2=" 5")] * 2,
        ],
        order_extras=[extra(6, None, **dict.fromkeys(PARTITION_COLUMNS, ""))],
    )
    with pytest.raises(QualityError, match="2 records") as exc_info:
        load_orders(invalid_sources, table, strict_partitions=True)
    violations = exc_info.value.verdicts[0].results
    assert values(violations, *violations.columns) == [
        ("order_extras", 6, None, "", 1),
        ("order_feed", 5, "A", "202401 5", 2),
    ]
    assert values(table.read(), "order_number") == ["A", "B"]


def test_compaction_preserves_rows_and_recovers_from_interruption(inputs, warehouse):
    feed = [record(1, "A"), record(2, None), record(3, "B", **LATE)]
    feed += [
        record(4, "C", updated_ts="2024-02-01", **LATE),
        record(5, "D", loaded_at=MARCH),
    ]
    sources = inputs(order_feed=feed)
    table = warehouse.table("orders")
    for cutoff in (FEBRUARY, MARCH):
        load_orders(sources.as_of(cutoff), table)
    before = table.read().toArrow()
    with stopping_at("orders"), pytest.raises(Stopped):
        compact_orders(table)
    assert values(summarize_monthly_files(table.read()), "row_count", "file_count") == [
        (1, 1),
        (4, 2),
    ]
    compact_orders(table)
    assert values(summarize_monthly_files(table.read()), "row_count", "file_count") == [
        (1, 1),
        (4, 1),
    ]
    assert_same_rows(table.read().toArrow(), before)
    load_orders(sources, table)
    assert values(table.read(), "order_number") == [
        None,
        None,
        None,
        "A",
        "B",
        "C",
        "D",
    ]


def test_each_run_appends_first_null_key_record_as_of_its_cutoff(inputs, warehouse):
    sources = inputs(
        order_feed=[
            record(5, None, cancel_reason="january"),
            record(6, None, cancel_reason="later export", partition_2="20", **LATE),
            record(
                1,
                None,
                cancel_reason="earlier export",
                partition_2="01",
                loaded_at=MARCH,
            ),
        ]
    )
    table = warehouse.table("orders")
    for cutoff in (FEBRUARY, MARCH, datetime(2024, 4, 1), FEBRUARY):
        load_orders(sources.as_of(cutoff), table)
    assert values(table.read(), "run_number", "cancel_reason") == [
        (1, "january"),
        (2, "january"),
        (3, "earlier export"),
        (4, "january"),
    ]


def test_backfill_updates_only_null_fees_and_is_idempotent(late_arrivals, warehouse):
    table = warehouse.table("orders")
    backfill_fees(late_arrivals.as_of(FEBRUARY), table)
    for _ in range(2):
        backfill_fees(late_arrivals, table)
        assert values(
            table.read(), "cancel_reason", "retail_delivery_fee", "merge_action"
        ) == [
            ("new", 1, "inserted"),
            ("stored", 1, "backfilled"),
        ]


def test_backfill_rewrites_only_changed_month_partitions(inputs, warehouse):
    feed = [record(1, "A"), record(2, "B"), record(3, "C", updated_ts="2024-02-01")]
    table, versions = warehouse.table("orders"), []
    for extras in ([], [extra(1, "A")], [extra(1, "A")]):
        backfill_fees(inputs(order_feed=feed, order_extras=extras), table)
        versions.append(table.receipt().folders)
    (january, february), merged, rerun = versions
    assert january not in merged and february in merged and rerun == merged
    assert values(table.read(), "order_number", "retail_delivery_fee") == [
        ("A", 1),
        ("B", None),
        ("C", None),
    ]
