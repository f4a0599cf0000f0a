"""Tests that compare the approximate jobs with exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest

from cancelmart.analytics.estimates import (
    MONITORED_KEYS,
    approx_canceled_value_quantiles,
    approx_distinct_cancellations,
    approx_dominant_keys,
)
from tests.rows import line, record
from tests.support import values


def test_distinct_estimates_ignore_duplicates_and_row_order(run):
    rng = random.Random(1)
    feed = [
        record(
            feed_id,
            f"O{rng.randrange(30_000)}",
            customer_id=rng.choice([None, 1, 2, 3]),
            updated_ts=f"2024-0{rng.randint(1, 2)}-{rng.randint(10, 28)}",
        )
        for feed_id in range(40_000)
    ]
    baseline = values(
        run(approx_distinct_cancellations, order_feed=feed), "order_estimate"
    )
    feed += feed[:1000]
    rng.shuffle(feed)
    estimates = run(approx_distinct_cancellations, order_feed=feed).collect()
    assert sorted(row.order_estimate for row in estimates) == baseline
    assert sorted(row.period_label for row in estimates) == [
        "2024-01",
        "2024-02",
        "all",
    ]
    for actual in estimates:
        rows = [
            row for row in feed if actual.period_label in ("all", row["updated_ts"][:7])
        ]
        orders = {row["order_number"] for row in rows}
        assert actual.order_estimate == pytest.approx(len(orders), rel=0.02)
        assert (actual.row_count, actual.seller_estimate, actual.address_estimate) == (
            len(rows),
            3,
            0,
        )


def test_quantiles_are_input_values_within_half_percent_rank_error(run):
    rng = random.Random(2)
    amounts = {
        "USD": sorted(
            Decimal(int(rng.lognormvariate(9, 2)) - 500) / 100 for _ in range(30_000)
        ),
        None: [Decimal("-999999999999.99")],
    }
    pairs = [(currency, amount) for currency in amounts for amount in amounts[currency]]
    pairs += [("USD", None), ("CAD", None)]
    rng.shuffle(pairs)
    feed = [
        record(feed_id, f"O{feed_id}", order_currency=currency, total_amount=amount)
        for feed_id, (currency, amount) in enumerate(pairs)
    ]
    quantiles = run(
        approx_canceled_value_quantiles, order_feed=feed + feed[:500]
    ).collect()
    assert len(quantiles) == 6
    for actual in quantiles:
        sorted_amounts = amounts[actual.order_currency]
        assert (
            actual.order_count == len(sorted_amounts)
            and actual.amount in sorted_amounts
        )
        assert bisect_left(sorted_amounts, actual.amount) <= (
            actual.pct + 0.5
        ) / 100 * len(sorted_amounts)
        assert bisect_right(sorted_amounts, actual.amount) >= (
            actual.pct - 0.5
        ) / 100 * len(sorted_amounts)


def test_finds_dominant_keys_in_long_tailed_distribution(run):
    rng = random.Random(3)

    def sample_skewed_key():
        return rng.choice([None, int(rng.paretovariate(0.7)), rng.randrange(10**9)])

    tables = {
        "order_feed": [
            record(i, "A", customer_id=sample_skewed_key()) for i in range(20_000)
        ],
        "order_lines": [
            line("1", "A", product_id_stripped=part) for part in ("p", "P", "", None)
        ],
    }
    expected = []
    for column, table in MONITORED_KEYS.items():
        counts = Counter(
            row[column] for row in tables[table] if row.get(column) is not None
        )
        total = counts.total()
        expected += [
            (column, str(key), total, n)
            for key, n in counts.items()
            if n >= total / 500
        ]
    result_df = run(approx_dominant_keys, **tables)
    assert values(result_df, *result_df.columns) == sorted(expected)


@pytest.mark.parametrize(
    "job",
    [
        approx_distinct_cancellations,
        approx_canceled_value_quantiles,
        approx_dominant_keys,
    ],
)
def test_empty_input_returns_no_estimates(run, job):
    assert run(job).isEmpty()
