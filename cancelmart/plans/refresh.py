"""The scheduled end-to-end pipeline that builds, publishes and validates the fact table."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from cancelmart.config import Config
from cancelmart.functions.money import sum_amounts
from cancelmart.functions.times import utc_now
from cancelmart.operators.diff import union_versions, find_changed_keys
from cancelmart.operators.joins import union_all
from cancelmart.periods import PREVIOUS_CUTOFF, SNAPSHOT_TIME
from cancelmart.plans.compaction import compact_orders
from cancelmart.plans.mart import REPORT_FRESHNESS_TABLE, stage_fact
from cancelmart.plans.orders import load_orders
from cancelmart.plans.publish import publish
from cancelmart.plans.report import PREFIX, build_report_for_subset
from cancelmart.quality.checks import evaluate_checks
from cancelmart.quality.freshness import check_source_freshness
from cancelmart.quality.suites import FACT_CHECKS, ORDER_CHECKS, REPORT_CHECKS
from cancelmart.quality.verdict import ValidationResult, record_results
from cancelmart.sources import Sources
from cancelmart.storage import Warehouse

log = logging.getLogger(__name__)

STAGES = ("freshness", "base", "report", "mart", "live", "checks")
FRESHNESS_TABLE = "refresh_freshness"
CHECK_TABLE = "refresh_checks"


class RefreshPipeline:
    """Runs the stages in order. Stale sources and failed checks are recorded but non-blocking.

    Each stage ends by committing one table under the run number. These commits act as checkpoints,
    so a new process can resume an interrupted run.

    Args:
        loaded_before: ignore feed records loaded at or after this time.
        now: reference time for source and report freshness; defaults to the current time.
        full_refresh: rebuild the order table instead of appending to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: Config,
        *,
        loaded_before: datetime | None = None,
        now: datetime | None = None,
        full_refresh: bool = False,
    ):
        self._config = config
        self._now = now
        self._full_refresh = full_refresh
        self._sources = Sources(spark, config.sources, config.tier_list, loaded_before)
        self._warehouse = Warehouse(spark, config.warehouse)
        table_names = {
            "freshness": FRESHNESS_TABLE,
            **vars(config.tables),
            "checks": CHECK_TABLE,
        }
        self.tables = {
            stage: self._warehouse.table(table_names[stage]) for stage in STAGES
        }
        self._report_verdicts = self._warehouse.table(REPORT_FRESHNESS_TABLE)
        self._steps: dict[str, Callable[[int], None]] = {
            "freshness": self._record_freshness,
            "base": self._load_orders,
            "report": self._build_report,
            "mart": self._stage_fact,
            "live": self._publish,
            "checks": self._record_checks,
        }

    def run(self, until: str = STAGES[-1]) -> int:
        """Resume the last run if it was interrupted, or start a new one; return the run number.

        The run stops after stage `until`. A full refresh always starts a new run.
        """
        run = self._last_run()
        started = self.tables[STAGES[0]].has_finished(run)
        completed = self.tables[STAGES[-1]].has_finished(run)
        if completed or not started or self._full_refresh:
            run += 1
        for stage in STAGES[: STAGES.index(until) + 1]:
            if self.tables[stage].has_finished(run):
                log.info("run %d: %s has finished before", run, stage)
            else:
                self._execute(stage, run)
            self._expose_after(stage)
        return run

    def run_stage(self, stage: str) -> int:
        """Execute one stage against the stored tables as a new run and return the run number."""
        run = self._last_run() + 1
        self._execute(stage, run)
        self._expose_after(stage)
        return run

    def pending_changes(self) -> DataFrame:
        """Return the orders whose rows differ between the live and staged fact tables."""
        versions = union_versions(
            self.tables["live"].read(), self.tables["mart"].read()
        )
        return find_changed_keys(versions, "order_id")

    def roll_back(self, target_run: int) -> int:
        """Restore the live table as of `target_run` in a new run and return the run number."""
        live = self.tables["live"]
        run = self._last_run() + 1
        live.finish(live.receipt(target_run), run)
        log.info("run %d: the fact table of run %d is live again", run, target_run)
        self._expose_after("live")
        return run

    def compact(self) -> int:
        """Compact the order table by month as a new run and return the run number."""
        run = self._last_run() + 1
        compact_orders(self.tables["base"], run=run)
        self._expose_after("base")
        return run

    def verdicts(self, run: int) -> list[ValidationResult]:
        """Return the source freshness, report freshness and check results stored for `run`."""
        tables = (
            self.tables["freshness"],
            self._report_verdicts,
            self.tables["checks"],
        )
        return [
            ValidationResult.stored(table, run)
            for table in tables
            if table.has_finished(run)
        ]

    def control_totals(self, run: int) -> DataFrame:
        """Return each table's row count, order count and raw sum of order totals for a completed run."""
        columns_by_stage = {
            "base": ("order_number", "total_amount"),
            "report": (f"{PREFIX}identifier", f"{PREFIX}total_amount"),
            "mart": ("order_id", "total_amount"),
            "live": ("order_id", "total_amount"),
        }
        return union_all(
            self.tables[stage]
            .read(run)
            .agg(
                lit(run).alias("run_number"),
                lit(stage).alias("stage"),
                count("*").alias("row_count"),
                count_distinct(order_column).alias("order_count"),
                sum_amounts(amount_column).alias("total_amount_sum"),
            )
            for stage, (order_column, amount_column) in columns_by_stage.items()
        )

    def _last_run(self) -> int:
        return max(
            table.last_run() for table in (*self.tables.values(), self._report_verdicts)
        )

    def _execute(self, stage: str, run: int) -> None:
        log.info("run %d: %s", run, stage)
        self._steps[stage](run)

    def _expose_after(self, stage: str) -> None:
        """Update the view, even on resume, since the run may have stopped right after the write."""
        if self._config.view_schema:
            self.tables[stage].expose(self._config.view_schema)

    def _record_freshness(self, run: int) -> None:
        thresholds = self._config.freshness
        by_files = self._config.freshness_by_files
        results = check_source_freshness(
            self._sources, thresholds, self._now or utc_now(), by_files=by_files
        )
        record_results(results, self.tables["freshness"], run)

    def _load_orders(self, run: int) -> None:
        load_orders(
            self._sources,
            self.tables["base"],
            run,
            full_refresh=self._full_refresh,
            strict_partitions=self._config.strict_partitions,
        )

    def _build_report(self, run: int) -> None:
        self.tables["report"].replace(
            build_report_for_subset(self.tables["base"].read(), self._sources), run
        )

    def _stage_fact(self, run: int) -> None:
        report = self.tables["report"]
        staging = self.tables["mart"]
        stage_fact(report, staging, self._report_verdicts, run, self._now)

    def _publish(self, run: int) -> None:
        publish(self.tables["mart"], self.tables["live"], run)

    def _record_checks(self, run: int) -> None:
        suites = {"base": ORDER_CHECKS, "report": REPORT_CHECKS, "live": FACT_CHECKS}
        results = union_all(
            evaluate_checks(self.tables[stage].read(), checks).select(
                lit(self.tables[stage].name).alias("table_name"), "*"
            )
            for stage, checks in suites.items()
        )
        record_results(results, self.tables["checks"], run)


def canceled_orders_refresh(
    spark: SparkSession,
    location: str,
    warehouse_dir: str | None = None,
    first_cutoff: datetime = PREVIOUS_CUTOFF,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Simulate two runs of the scheduled refresh and return their control totals.

    The first run reads the feeds up to `first_cutoff`. The second reads all records; it is stopped
    after the report stage and resumed using only the stored tables.
    """
    config = Config(location, Warehouse(spark, warehouse_dir).root)
    first_run = RefreshPipeline(
        spark, config, loaded_before=first_cutoff, now=first_cutoff
    ).run()
    RefreshPipeline(spark, config, now=now).run(until="report")
    resumed_pipeline = RefreshPipeline(spark, config, now=now)
    second_run = resumed_pipeline.run()
    return union_all(
        resumed_pipeline.control_totals(run) for run in (first_run, second_run)
    )
