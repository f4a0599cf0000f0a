"""Tests for the scheduled refresh and the incremental fact load, including failure recovery."""

from datetime import datetime

import pytest

from cancelmart.config import Config, TableNames
from cancelmart.plans.incremental_fact import load_fact_incrementally
from cancelmart.plans.mart import stage_fact
from cancelmart.plans.refresh import STAGES, RefreshPipeline
from cancelmart.plans.report import rebuild_report
from cancelmart.storage import MissingTableError
from tests.rows import line, record, seller
from tests.support import Stopped, stopping_at, values

FEBRUARY = datetime(2024, 2, 1)


@pytest.fixture
def sources(inputs):
    return inputs(
        order_feed=[record(1, "A"), record(2, "B", loaded_at="2024-02-15 00:00")],
        order_lines=[line("1", "A"), line("2", "B")],
        sellers=[seller(1)],
    )


def test_interrupted_refresh_resumes_without_rerunning_completed_stages(
    spark, sources, warehouse
):
    config = Config(
        sources.location, warehouse.root, tables=TableNames(live="cancellations")
    )
    tables = RefreshPipeline(spark, config).tables
    for index, stage in enumerate(STAGES):
        with stopping_at(tables[stage].name, after=stage == "report"), pytest.raises(
            Stopped
        ):
            RefreshPipeline(spark, config).run()
        assert all(
            tables[upstream].finished_runs() == [1] for upstream in STAGES[:index]
        )
        assert not any(
            tables[downstream].exists() for downstream in STAGES[index + 1 :]
        )

    resumed = RefreshPipeline(spark, config)
    assert resumed.run() == 1
    assert values(warehouse.table("cancellations").read(), "order_id") == ["A", "B"]
    freshness, report, checks = resumed.verdicts(1)
    assert freshness.errors and checks.errors and not report.errors
    assert dict(checks.results.groupBy("table_name").count().collect()) == {
        "orders": 31,
        "report": 59,
        "cancellations": 58,
    }


def test_review_publish_and_roll_back(spark, sources, warehouse):
    spark.sql("CREATE DATABASE reporting")
    config = Config(sources.location, warehouse.root, view_schema="reporting")
    RefreshPipeline(spark, config, loaded_before=FEBRUARY).run()

    pipeline = RefreshPipeline(spark, config)
    assert pipeline.run(until="mart") == 2
    assert values(spark.table("reporting.orders"), "order_number") == ["A", "B"]
    assert values(pipeline.pending_changes(), "order_id", "change_type") == [
        ("B", "added")
    ]
    assert values(spark.table("reporting.fact"), "order_id") == ["A"]

    assert pipeline.run(until="live") == 2
    assert values(spark.table("reporting.fact"), "order_id") == ["A", "B"]

    assert pipeline.roll_back(1) == 3
    assert values(spark.table("reporting.fact"), "order_id") == ["A"]

    assert pipeline.run_stage("live") == 4
    assert values(spark.table("reporting.fact"), "order_id") == ["A", "B"]
    assert pipeline.tables["report"].finished_runs() == [1, 2]


def test_run_stage_requires_upstream_table(spark, sources, warehouse):
    with pytest.raises(MissingTableError, match="report"):
        RefreshPipeline(spark, Config(sources.location, warehouse.root)).run_stage(
            "mart"
        )


def test_empty_report_fails_validation_but_is_still_staged(inputs, warehouse):
    staging = warehouse.table("staging")
    result = stage_fact(
        rebuild_report(inputs(), warehouse), staging, warehouse.table("verdicts")
    )
    assert values(result.results, "not_empty", "status") == [(False, "error")]
    assert len(staging.read().columns) == 64


def test_incremental_fact_load_recovers_from_interruption_between_writes(
    sources, warehouse
):
    orders = warehouse.table("orders")
    fact = warehouse.table("fact")
    with stopping_at("orders", after=True), pytest.raises(Stopped):
        load_fact_incrementally(sources.as_of(FEBRUARY), orders, fact)
    assert not fact.exists()
    for _ in range(2):
        load_fact_incrementally(sources, orders, fact, run=2)
        assert values(fact.read(), "order_id", "run_number") == [("A", 1), ("B", 2)]
