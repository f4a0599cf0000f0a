"""Persistence and error reporting for data quality check results."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from cancelmart.storage import Table

log = logging.getLogger(__name__)

PASS = "pass"
WARN = "warn"
ERROR = "error"


class QualityError(RuntimeError):
    """Raised when at least one check has error status, after the results have been persisted."""

    def __init__(self, *validations: ValidationResult):
        lines = (
            line
            for validation in validations
            for line in (validation.summary(), *validation.errors)
        )
        super().__init__("\n".join(lines))
        self.verdicts = validations


@dataclass(frozen=True)
class ValidationResult:
    """The check results of one validation run, with its errors and warnings as JSON strings."""

    name: str
    results: DataFrame
    errors: list[str]
    warnings: list[str]

    @classmethod
    def stored(cls, table: Table, run: int) -> ValidationResult:
        """Load a run's persisted results, one row per declared check."""
        results_df = table.read_added(run).drop("run_number")
        failed_df = results_df.filter(col("status") != PASS)
        failures = failed_df.select("status", to_json(struct("*"))).collect()
        errors = [row_json for status, row_json in failures if status == ERROR]
        warnings = [row_json for status, row_json in failures if status == WARN]
        return cls(table.name, results_df, errors, warnings)

    def summary(self) -> str:
        """Return the error and warning counts as a single log line."""
        return f"{self.name}: {len(self.errors)} errors, {len(self.warnings)} warnings"

    def outcome(self, strict: bool = True) -> DataFrame:
        """Return the results. If `strict`, errors raise QualityError; warnings never raise."""
        if strict and self.errors:
            raise QualityError(self)
        return self.results


def record_results(
    results_df: DataFrame, table: Table, run: int | None = None
) -> ValidationResult:
    """Append results with a `status` column to their history table and log a summary."""
    run = run or table.last_run() + 1
    table.append(results_df.withColumn("run_number", lit(run)), run)
    validation = ValidationResult.stored(table, run)
    level = logging.WARNING if validation.warnings else logging.INFO
    log.log(logging.ERROR if validation.errors else level, validation.summary())
    return validation
