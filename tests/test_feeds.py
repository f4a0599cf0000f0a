"""Tests for the side outputs and rerun behavior of the raw feed jobs."""

from datetime import datetime
from decimal import Decimal
from unittest.mock import Mock

import pytest

from cancelmart.feeds.landing import LANDED_TABLE, feed_partition_landing, land_feed
from cancelmart.feeds.order_state import upsert_states
from cancelmart.feeds.promotions import MALFORMED_TABLE, promotion_json_extract
from cancelmart.functions.feed import PARTITION_COLUMNS
from cancelmart.sources import Sources
from tests.rows import extra, record
from tests.support import Stopped, assert_same_rows, stopping_at, values


def test_landing_is_idempotent_and_preserves_rows(spark, inputs, warehouse):
    days = ["03", "3", "xx", "a/b", None]
    feed = [record(feed_id, "A", partition_2=day) for feed_id, day in enumerate(days)]
    sources = inputs(order_feed=feed + feed[:1])
    for _ in range(2):
        feed_partition_landing(spark, sources.location, warehouse.root)
    landed_df = warehouse.table(LANDED_TABLE).read()
    assert_same_rows(landed_df.toArrow(), sources["order_feed"].toArrow())


def shuffled_bytes(df):
    """Execute a DataFrame with a single shuffle and return the compressed shuffle size in bytes."""
    df.collect()
    result_stage = df._jdf.queryExecution().executedPlan().executedPlan()
    shuffle = result_stage.plan().collectLeaves().head()
    return sum(shuffle.mapStats().get().bytesByPartitionId())


def test_landing_shuffles_fewer_bytes_than_source_column_order(spark, data_root):
    feed_df = Sources(spark, str(data_root / "sf0.001"))["order_feed"]
    table = Mock()
    land_feed(feed_df, table)
    (landed_df,) = table.replace.call_args.args
    assert shuffled_bytes(landed_df) < shuffled_bytes(
        feed_df.hint("rebalance", *PARTITION_COLUMNS)
    )


def test_landing_preserves_column_order_and_counts_edge_case_rows(
    spark, inputs, warehouse
):
    days_and_orders = [
        ("03", "A"),
        ("03", "A"),
        ("03", None),
        ("3", ""),
        ("", "A"),
        (None, "B"),
    ]
    feed = [
        record(feed_id, order, partition_2=day, total_amount=None)
        for feed_id, (day, order) in enumerate(days_and_orders)
    ]
    sources = inputs(order_feed=feed + feed[:1])
    partition_stats_df = feed_partition_landing(spark, sources.location, warehouse.root)
    counts = values(
        partition_stats_df, "partition_2", "row_count", "record_count", "order_count"
    )
    assert counts == [(None, 2, 2, 2), ("03", 4, 3, 1), ("3", 1, 1, 1)]
    stored_schema = warehouse.table(LANDED_TABLE).receipt().struct
    assert stored_schema == sources["order_feed"].schema


def test_upsert_keeps_latest_state_after_late_replayed_and_interrupted_batches(
    inputs, warehouse
):
    newer = [record(2, "A", order_status="Shipped", updated_ts="2024-01-12 00:00")]
    older = [record(1, "A"), record(3, None), record(4, "A", updated_ts=None)]
    newer, older = (inputs(order_feed=rows)["order_feed"] for rows in (newer, older))
    states = warehouse.table("states")
    rejects = warehouse.table("rejects")

    upsert_states(newer, states, rejects)
    with stopping_at("states"), pytest.raises(Stopped):
        upsert_states(older, states, rejects)
    for batch in (older, newer, older):
        upsert_states(batch, states, rejects)

    state = values(states.read(), "order_number", "order_status", "first_canceled_ts")
    assert state == [("A", "Shipped", datetime(2024, 1, 10, 9))]
    assert values(rejects.read(), "feed_id") == [3, 4]


def test_upsert_rewrites_only_affected_month_partitions(inputs, warehouse):
    states = warehouse.table("states")
    rejects = warehouse.table("rejects")
    first_batch = [
        record(1, "A"),
        record(2, "B"),
        record(3, "C", loaded_at="2024-02-01"),
    ]
    upsert_states(inputs(order_feed=first_batch)["order_feed"], states, rejects)
    january_dir, february_dir = states.receipt().folders

    second_batch = [
        record(4, "A", loaded_at="2024-03-01"),
        record(5, "D", loaded_at="2024-03-01"),
    ]
    upsert_states(
        inputs(order_feed=second_batch + first_batch)["order_feed"], states, rejects
    )
    assert {january_dir, february_dir} & {*states.receipt().folders} == {february_dir}
    latest_feed_ids = dict(values(states.read(), "order_number", "feed_id"))
    assert (
        latest_feed_ids == {"A": 4, "B": 2, "C": 3, "D": 5}
        and states.read().count() == 4
    )


def test_malformed_promotions_are_quarantined_with_raw_payload(
    spark, inputs, warehouse
):
    # The malformed JSON payloads are synthetic.
    payloads = {
        "sound": '[{"code": "X", "amount": -1.005}, {}]',
        "empty": "[]",
        "blank": "  ",
        "cut off": '[{"code": "X"',
        "no array": '{"code": "X"}',
    }
    extras = [
        extra(record_id, order, promotion_discount_data=payloads[order])
        for record_id, order in enumerate(payloads)
    ]
    result_df = promotion_json_extract(
        spark, inputs(order_extras=extras).location, warehouse.root
    )
    assert values(
        result_df, "order_number", "promotion_number", "amount", "is_valid"
    ) == [
        ("cut off", 0, None, False),
        ("no array", 0, None, False),
        ("sound", 1, Decimal("-1.01"), True),
        ("sound", 2, None, True),
    ]
    malformed = dict(warehouse.table(MALFORMED_TABLE).read().collect())
    assert malformed == {order: payloads[order] for order in ("cut off", "no array")}
