"""Tests for data quality checks, source freshness, quarantining and failure reporting."""

import os
from datetime import UTC, datetime, timedelta
from shutil import copyfile

import pytest

from cancelmart.quality import checks
from cancelmart.quality.freshness import (
    HOURLY,
    FreshnessThresholds,
    source_file_freshness,
    source_freshness,
)
from cancelmart.quality.quarantine import quarantine_invalid_lines
from cancelmart.quality.suites import check_table
from cancelmart.quality.verdict import WARN, QualityError
from tests.rows import checkout, dealer, extra, line, owned_brand, record, seller
from tests.support import values

NOW = datetime(2024, 7, 1)


@pytest.fixture
def rows(spark):
    return spark.sql(
        "VALUES ('a', 0), ('a', -1), ('a', 2), ('A', 2), ('', NULL), (NULL, 1), (NULL, 1)"
    ).toDF("text", "number")


def test_failure_counts_for_each_check_type(rows):
    suite = [
        checks.not_empty(),
        checks.unique("text"),
        checks.not_null("text", WARN),
        checks.accepted_values("text", ["a"]),
        checks.amount_non_negative("number"),
        checks.quantity_positive("number"),
    ]
    assert values(
        checks.evaluate_checks(rows, suite), "check_name", "failures", "status"
    ) == [
        ("accepted_values", 2, "error"),
        ("amount_non_negative", 1, "error"),
        ("not_empty", 0, "pass"),
        ("not_null", 2, "warn"),
        ("quantity_positive", 2, "error"),
        ("unique", 1, "error"),
    ]
    empty_input_failures = checks.evaluate_checks(rows.limit(0), suite).filter(
        "failures > 0"
    )
    assert values(empty_input_failures, "check_name") == ["not_empty"]


def test_errors_are_persisted_before_raising_and_warnings_do_not_raise(rows, warehouse):
    table = warehouse.table("texts")
    table.replace(rows)
    warn_result = check_table(table, [checks.not_null("text", WARN)])
    assert values(warn_result.outcome(), "status") == ["warn"]
    with pytest.raises(QualityError, match='"column_name":"text"'):
        check_table(table, [checks.not_null("text")]).outcome()
    history = warehouse.table("texts_checks").read()
    assert values(history, "run_number", "status") == [(1, "warn"), (2, "error")]


def test_invalid_severity_and_thresholds_are_rejected():
    with pytest.raises(ValueError, match="severity"):
        checks.not_null("text", "fatal")
    with pytest.raises(ValueError, match="warn first"):
        FreshnessThresholds(warn_after_hours=4, error_after_hours=2)


def test_age_equal_to_freshness_threshold_does_not_breach_it(spark, inputs):
    def ago(**age):
        return NOW - timedelta(**age)

    location = inputs(
        order_feed=[record(1, "A", loaded_at=ago(hours=2))],
        order_extras=[extra(1, "A", loaded_at=ago(hours=2, seconds=1))],
        order_checkouts=[checkout("A", loaded_at=ago(hours=4))],
        sellers=[seller(1, loaded_at=ago(hours=4, seconds=1))],
        oem_brands=[owned_brand("M", "Acme") | {"loaded_at": ago(hours=24)}],
    ).location
    assert dict(
        values(source_freshness(spark, location, now=NOW), "source_table", "status")
    ) == {
        "order_feed": "pass",
        "order_extras": "warn",
        "order_checkouts": "warn",
        "sellers": "error",
        "dealer_accounts": "error",
        "oem_brands": "pass",
    }
    with pytest.raises(QualityError, match="2 errors, 2 warnings"):
        source_freshness(spark, location, now=NOW, strict=True)


def test_file_freshness_uses_modification_time_and_supports_undeclared_tables(
    spark, inputs
):
    location = inputs(sellers=[seller(1)], dealer_accounts=[dealer("D", "M")]).location
    copyfile(f"{location}/sellers.parquet", f"{location}/ad_spend.parquet")
    age_hours = {"sellers": 1, "dealer_accounts": 3, "ad_spend": 5}
    for name, hours in age_hours.items():
        mtime = (NOW - timedelta(hours=hours)).replace(tzinfo=UTC).timestamp()
        os.utime(f"{location}/{name}.parquet", (mtime, mtime))

    thresholds = dict.fromkeys(age_hours, HOURLY)
    result = source_file_freshness(spark, location, limits=thresholds, now=NOW)
    assert values(result, "age_seconds", "source_table", "status") == [
        (3600, "sellers", "pass"),
        (10800, "dealer_accounts", "warn"),
        (18000, "ad_spend", "error"),
    ]


def test_each_distinct_line_is_routed_to_either_clean_or_quarantine(inputs, warehouse):
    lines = [
        line("sound", "A"),
        line("warned", "A", product_id_stripped=None),
        *[line("bad", "A", product_id_stripped=None, quantity=0, price="-1.00")] * 2,
    ]
    clean = warehouse.table("clean")
    quarantine = warehouse.table("quarantine")
    quarantine_invalid_lines(
        inputs(order_lines=lines)["order_lines"], clean, quarantine
    )
    assert values(clean.read(), "id", "severity") == [
        ("sound", "pass"),
        ("warned", "warn"),
    ]
    failed = "price:amount_non_negative,product_id_stripped:not_null,quantity:quantity_positive"
    assert values(quarantine.read(), "id", "copies", "failed_checks") == [
        ("bad", 2, failed)
    ]
