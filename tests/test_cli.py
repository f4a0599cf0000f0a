"""Tests for the CLI and its config file."""

import os
from pathlib import Path

import pytest

from cancelmart.cli import EXIT_SETUP_ERROR, EXIT_CHECKS_FAILED, main
from cancelmart.config import Config, ConfigError
from cancelmart.jobs import JOBS
from cancelmart.quality.freshness import SOURCE_THRESHOLDS
from tests.rows import line, record, seller
from tests.support import values

PROJECT_ROOT = Path(__file__).parents[1]


@pytest.fixture
def location(inputs):
    return inputs(
        order_feed=[record(1, "A"), record(2, "B", loaded_at="2024-02-15 00:00")],
        order_lines=[line("1", "A")],
        sellers=[seller(1)],
    ).location


@pytest.fixture
def config(location, warehouse, monkeypatch):
    monkeypatch.setenv("CANCELMART_SOURCES", location)
    monkeypatch.setenv("CANCELMART_WAREHOUSE", warehouse.root)
    return str(PROJECT_ROOT / "examples" / "refresh.toml")


def test_example_config_matches_defaults(config, location, warehouse):
    assert Config.load(config) == Config(
        location, warehouse.root, freshness=SOURCE_THRESHOLDS
    )


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("", "warehouse"),
        ("warehouse = '${NOT_SET_ANYWHERE}'", "NOT_SET_ANYWHERE"),
        ("warehouse = 'w'\nwarehose = 'w'", "warehose"),
        ("warehouse = 'w'\ntables.live = 'report'", "a table of its own"),
        (
            "warehouse = 'w'\nfreshness.sellers.warn_after_hours = 1",
            "error_after_hours",
        ),
    ],
)
def test_invalid_config_raises_descriptive_error(tmp_path, text, message):
    path = tmp_path / "settings.toml"
    path.write_text(f"sources = 's'\n{text}")
    with pytest.raises(ConfigError, match=message):
        Config.load(path)


def test_refresh_publishes_and_reports_failed_checks_via_exit_code(
    config, warehouse, capsys
):
    assert main(["refresh", config, "--stage", "report"]) == EXIT_SETUP_ERROR
    assert (
        main(["refresh", config, "--stage", "base", "--loaded-before", "2024-02-01"])
        == 0
    )
    assert values(warehouse.table("orders").read(), "order_number") == ["A"]

    assert main(["refresh", config]) == EXIT_CHECKS_FAILED
    assert values(warehouse.table("fact").read(), "order_id") == ["A"]
    assert main(["changes", config]) == 0
    assert main(["rollback", config, "1"]) == EXIT_SETUP_ERROR
    assert main(["rollback", config, "2"]) == 0

    capsys.readouterr()
    assert main(["status", config]) == 0
    runs = {
        row.split()[0]: row.split()[-1] for row in capsys.readouterr().out.splitlines()
    }
    assert (runs["mart"], runs["live"]) == ("2", "3")


def test_stale_report_fails_mart_stage(config, warehouse):
    for stage in ("base", "report", "mart"):
        assert main(["refresh", config, "--stage", stage]) == 0
    for file in Path(warehouse.root, "report").rglob("*.parquet"):
        os.utime(file, (0, 0))
    assert main(["refresh", config, "--stage", "mart"]) == EXIT_CHECKS_FAILED


def test_refresh_supports_file_based_source_freshness(location, warehouse, tmp_path):
    path = tmp_path / "settings.toml"
    thresholds = "{warn_after_hours = 1, error_after_hours = 2}"
    for by_files, exit_code in [
        ("false", EXIT_CHECKS_FAILED),
        ("true", 0),
        ("'no'", EXIT_SETUP_ERROR),
    ]:
        path.write_text(
            f"sources = '{location}'\nwarehouse = '{warehouse.root}'\n"
            f"freshness_by_files = {by_files}\nfreshness.order_feed = {thresholds}"
        )
        assert main(["refresh", str(path), "--stage", "freshness"]) == exit_code


def test_run_checks_freshness_against_current_time(location, warehouse):
    main(["run", "source_freshness", location, "--warehouse", warehouse.root])
    freshness_df = (
        warehouse.table("source_freshness").read().filter("source_table = 'sellers'")
    )
    assert values(freshness_df, "status") == ["error"]


def test_intake_loads_despite_empty_feed_and_compact_preserves_rows(
    config, location, warehouse
):
    assert main(["intake", location, warehouse.root]) == EXIT_CHECKS_FAILED
    assert main(["compact", config]) == 0
    assert values(warehouse.table("orders").read(), "order_number") == ["A", "B"]


def test_stream_processes_available_data(config, warehouse):
    assert main(["stream", config, "canceled_order_stream"]) == 0
    assert values(warehouse.table("canceled_order_stream").read(), "order_number") == [
        "A",
        "B",
    ]


def test_run_passes_typed_options_and_writes_result(spark, location, tmp_path):
    output = str(tmp_path / "result")
    command = ["run", "pending_order_load", location, "--output", output]
    assert (
        main([*command, "--set", "first_cutof=2024-02-01T00:00:00"]) == EXIT_SETUP_ERROR
    )
    assert main([*command, "--set", "first_cutoff=2024-02-01T00:00:00"]) == 0
    assert values(spark.read.parquet(output), "order_number") == ["B"]


def test_run_prints_failed_check_results(location, capsys):
    assert main(["run", "source_freshness", location]) == EXIT_CHECKS_FAILED
    assert "dealer_accounts" in capsys.readouterr().out


def test_every_job_is_listed_and_documented(capsys):
    assert main(["jobs"]) == 0
    listing = capsys.readouterr().out
    docs = (PROJECT_ROOT / "docs" / "jobs.md").read_text()
    assert [
        name for name in JOBS if f"{name}(" not in listing or f"`{name}`" not in docs
    ] == []
