"""Test the most error-prone report and audit rules against hand-computed results."""

from datetime import date

from cancelmart.analytics.buyers import reorder_after_cancellation
from cancelmart.analytics.catalog import part_category_rollup
from cancelmart.analytics.channels import channel_cancellation_cube
from cancelmart.analytics.networks import (
    company_hierarchy_rollup,
    linked_order_clusters,
)
from cancelmart.analytics.sellers import seller_cancellation_spikes
from cancelmart.analytics.trends import cancel_reason_mix
from cancelmart.feeds.history import order_status_history
from tests.rows import dealer, line, record, seller
from tests.support import values


def test_reorder_is_different_order_placed_strictly_later_within_one_week(run):
    def placed_record(feed_id, order_number, address_id, placed_ts):
        return record(
            feed_id,
            order_number,
            order_status="Placed",
            shipping_address_id=address_id,
            placed_ts=placed_ts,
        )

    feed = [
        record(1, "won back", shipping_address_id=1),
        placed_record(2, "same instant", 1, "2024-01-10 09:00"),
        placed_record(3, "won back", 1, "2024-01-11 00:00"),
        placed_record(5, "tied", 1, "2024-01-17 09:00"),
        placed_record(4, "next", 1, "2024-01-17 09:00"),
        record(6, "lost", shipping_address_id=2),
        placed_record(7, "too late", 2, "2024-01-17 09:00:01"),
        record(8, "no address"),
        placed_record(9, "none either", None, "2024-01-11 00:00"),
    ]
    result_df = run(reorder_after_cancellation, order_feed=feed)
    assert values(result_df, "order_number", "reorder_number", "same_seller") == [
        ("lost", None, None),
        ("no address", None, None),
        ("won back", "next", True),
    ]


def test_status_history_merges_consecutive_statuses_and_allows_zero_length_periods(run):
    changes = [("Placed", 1), ("Placed", 2), ("Canceled", 3), ("Placed", 3)]
    feed = [
        record(feed_id, "A", order_status=status, updated_ts=f"2024-01-0{day}")
        for feed_id, (status, day) in enumerate(changes)
    ]
    periods_df = run(order_status_history, order_feed=feed * 2).selectExpr(
        "period_number",
        "previous_status",
        "day(valid_from)",
        "day(valid_to)",
        "record_count",
    )
    assert sorted(periods_df.collect()) == [
        (1, None, 1, 3, 2),
        (2, "Placed", 3, 3, 1),
        (3, "Canceled", 3, None, 1),
    ]


def test_share_change_compares_to_previous_calendar_month(run):
    reasons = [(1, "Stock"), (2, " STOCK "), (2, ""), (4, "stock")]
    feed = [
        record(
            feed_id, f"O{feed_id}", updated_ts=f"2024-0{month}-15", cancel_reason=reason
        )
        for feed_id, (month, reason) in enumerate(reasons)
    ]
    result_df = run(cancel_reason_mix, order_feed=feed, sellers=[seller(1)])
    assert values(result_df, "cancel_month", "reason", "share_change") == [
        (date(2024, 1, 1), "stock", None),
        (date(2024, 2, 1), "stock", -0.5),
        (date(2024, 2, 1), "unknown", 0.5),
        (date(2024, 4, 1), "stock", None),
    ]


def test_spike_must_exceed_three_times_trailing_28_day_mean(run):
    days = [1] * 28 + [29] * 3 + [30] * 3 + [31] * 2
    feed = [
        record(n, f"O{n}", updated_ts=f"2024-01-{day:02}") for n, day in enumerate(days)
    ]
    result_df = run(seller_cancellation_spikes, order_feed=feed, sellers=[seller(1)])
    assert values(result_df, "cancel_date", "prior_count", "lift") == [
        (date(2024, 1, 1), 0, None),
        (date(2024, 1, 30), 3, 28),
    ]


def test_order_in_two_tiers_counts_once_in_subtotal(run):
    cube_df = run(
        channel_cancellation_cube,
        order_feed=[record(1, "A")],
        order_lines=[line("1", "A"), line("1", "A", price="2.00"), line("2", "A")],
        sellers=[seller(1)],
        dealer_accounts=[
            dealer("coded", "M"),
            dealer("uncoded", "M", dealer_code=None),
        ],
    )
    columns = (
        "franchiser_channel_tier",
        "order_count",
        "item_count",
        "canceled_amount",
    )
    assert values(cube_df.filter("grouping_level >= 6"), *columns) == [
        (None, 1, 2, 10),
        ("Other", 1, 2, 10),
        ("Tier 3", 1, 2, 10),
    ]


def test_line_in_two_components_counts_once_in_parent_levels(run):
    category = {
        "category_code": "C",
        "category_name": "Body",
        "sub_category_name": "Doors",
    }
    result_df = run(
        part_category_rollup,
        order_feed=[record(1, "A")],
        order_lines=[line("1", "A", category_code="C", quantity=3)] * 2,
        sellers=[seller(1)],
        part_categories=[
            {**category, "component_name": name} for name in ("Hinge", "Latch")
        ],
    )
    assert values(result_df, "depth", "units") == [
        (0, 3),
        (1, 3),
        (2, 3),
        (3, 3),
        (3, 3),
    ]


def test_seller_with_two_paths_to_ancestor_company_counts_once(run):
    result_df = run(
        company_hierarchy_rollup,
        order_feed=[record(1, "A")],
        sellers=[
            seller(1, account_id="shop", parentid="group"),
            seller(1, account_id="shop", parentid="holding"),
            seller(2, account_id="group", parentid="holding"),
        ],
    )
    assert values(
        result_df, "account_id", "seller_count", "canceled_count", "depth", "is_top"
    ) == [
        ("group", 2, 1, 1, False),
        ("holding", 2, 1, 1, True),
        ("shop", 1, 1, 0, False),
    ]


def test_clusters_use_all_link_types_and_ignore_unknown_parents(run):
    feed = [
        record(1, "A", shipping_address_id=1),
        record(
            2,
            "B",
            shipping_address_id=1,
            channel_order_number="",
            order_status="Placed",
        ),
        record(3, "C", channel_order_number=""),
        record(4, "D", parent_order_number="C"),
        record(5, "X", parent_order_number="unknown"),
        record(6, "Y", parent_order_number="unknown"),
    ]
    result_df = run(linked_order_clusters, order_feed=feed)
    assert sorted(result_df.collect()) == [(order, "A", 4, 3) for order in "ABCD"]
