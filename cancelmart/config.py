"""Configuration for the scheduled refresh."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import astuple, dataclass, field
from pathlib import Path
from string import Template

from cancelmart.plans.mart import STAGING_TABLE
from cancelmart.plans.orders import ORDER_TABLE
from cancelmart.plans.publish import LIVE_TABLE
from cancelmart.plans.report import REPORT_TABLE
from cancelmart.quality.freshness import SOURCE_THRESHOLDS, FreshnessThresholds

_BOOLEAN_SETTINGS = ("freshness_by_files", "strict_partitions")


class ConfigError(ValueError):
    """A setting is missing, unknown or malformed."""


@dataclass(frozen=True)
class TableNames:
    """Output table names for each build stage."""

    base: str = ORDER_TABLE
    report: str = REPORT_TABLE
    mart: str = STAGING_TABLE
    live: str = LIVE_TABLE

    def __post_init__(self) -> None:
        names = astuple(self)
        if len(set(names)) < len(names):
            raise ConfigError(f"each stage needs a table of its own: {self}")


@dataclass(frozen=True)
class Config:
    """Input, output and validation settings for a refresh.

    Attributes:
        sources: a folder of input tables, or `catalog:<schema>`.
        warehouse: the folder for the output tables.
        tier_list: a CSV file of superstore tiers that overrides those in the storefronts table.
        view_schema: a catalog schema in which to maintain a view of each stage's table.
        tables: names of the output tables.
        freshness: the sources to monitor, with their freshness thresholds.
        freshness_by_files: use file modification times instead of `loaded_at` for every source.
        strict_partitions: fail the order load if a record has a non-numeric partition value.
    """

    sources: str
    warehouse: str
    tier_list: str | None = None
    view_schema: str | None = None
    tables: TableNames = TableNames()
    freshness: Mapping[str, FreshnessThresholds] = field(
        default_factory=SOURCE_THRESHOLDS.copy
    )
    freshness_by_files: bool = False
    strict_partitions: bool = False

    @classmethod
    def load(cls, path: str | Path) -> Config:
        """Load a TOML file, expanding `${NAME}` environment variables in top-level settings."""
        try:
            settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
            tables = TableNames(**settings.pop("tables", {}))
            thresholds = {
                name: FreshnessThresholds(**options)
                for name, options in settings.pop("freshness", {}).items()
            }
            flags = {name: settings.pop(name, False) for name in _BOOLEAN_SETTINGS}
            if not all(isinstance(value, bool) for value in flags.values()):
                raise ValueError(f"{' and '.join(_BOOLEAN_SETTINGS)} are true or false")
            expanded = {
                name: Template(value).substitute(os.environ)
                for name, value in settings.items()
            }
            return cls(
                **expanded,
                **flags,
                tables=tables,
                freshness=thresholds or SOURCE_THRESHOLDS,
            )
        except KeyError as error:
            raise ConfigError(
                f"{path}: environment variable {error} is not set"
            ) from error
        except (OSError, TypeError, ValueError) as error:
            raise ConfigError(f"{path}: {error}") from error
