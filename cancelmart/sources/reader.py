"""Read source tables from a folder or catalog and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cancelmart.functions.feed import loaded_between
from cancelmart.functions.times import to_utc_ntz
from cancelmart.sources.schemas import FEED_RECORD_IDS, SCHEMAS, TIER_LIST_SCHEMA
from cancelmart.storage import csv, files

CATALOG_PREFIX = "catalog:"

# By default a stream silently skips a new file that is a week older than the newest it has read.
_UNLIMITED_FILE_AGE = "3650000d"


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


@dataclass(frozen=True)
class Sources:
    """Provides access to source tables by name: `sources["order_feed"]`.

    Undeclared columns are ignored, and timezone-aware timestamps are read as UTC.

    Attributes:
        location: a folder containing `<table>.parquet` files or folders, which may be partitioned,
            or `catalog:<schema>` for tables in the session's catalog.
        tier_list: a CSV file with the header `hash,category` that overrides the storefronts' tiers.
        loaded_before: excludes feed records loaded at or after this time.
        overrides: DataFrames that replace the tables of the same name.
    """

    spark: SparkSession
    location: str
    tier_list: str | None = None
    loaded_before: datetime | None = None
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def __getitem__(self, name: str) -> DataFrame:
        df = self.overrides[name] if name in self.overrides else self._open(name)
        if self.loaded_before and name in FEED_RECORD_IDS:
            return df.filter(loaded_between(None, self.loaded_before))
        return df

    def open_together(self, *names: str) -> None:
        """List files and validate schemas for several tables in parallel instead of lazily."""
        unopened = [
            name
            for name in names
            if name not in self._opened and name not in self.overrides
        ]
        with ThreadPoolExecutor(len(SCHEMAS)) as pool:
            list(pool.map(inheritable_thread_target(self.spark)(self._open), unopened))

    def as_of(self, cutoff: datetime | None) -> Sources:
        """Return a copy whose feeds include only records loaded before `cutoff`."""
        return replace(self, loaded_before=cutoff)

    def with_tables(self, **tables: DataFrame) -> Sources:
        """Return a copy with the given tables overridden."""
        return replace(self, overrides={**self.overrides, **tables})

    def reopened(self) -> Sources:
        """Return a copy with an empty table cache, so newly landed files are picked up."""
        return replace(self, _opened={})

    def as_stored(self, name: str) -> DataFrame:
        """Read any table at the location, declared or not, using its stored schema."""
        if self._in_catalog:
            return self.spark.table(
                f"{self.location.removeprefix(CATALOG_PREFIX)}.{name}"
            )
        return self.spark.read.parquet(self._path(name))

    def stream(self, name: str, max_files: int | None = None) -> DataFrame:
        """Stream a table's files in arrival order, at most `max_files` per micro-batch."""
        if self._in_catalog:
            raise ValueError(
                "streams follow the files of a folder, not the tables of a catalog"
            )
        self._check(name, self.as_stored(name))
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        if files.is_folder(self.spark, self._path(name)):
            return reader.parquet(self._path(name))
        # A stream accepts a single file only if its path is a glob.
        return reader.parquet(self._path(f"{{{name}}}"))

    def listed_tiers(self) -> DataFrame:
        """Read the `tier_list` CSV as `hash` and `tier_category` columns."""
        return csv.read(self.spark, self.tier_list, TIER_LIST_SCHEMA).toDF(
            "hash", "tier_category"
        )

    @property
    def _in_catalog(self) -> bool:
        return self.location.startswith(CATALOG_PREFIX)

    def _path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"

    def _open(self, name: str) -> DataFrame:
        """Open and memoize a table, so that every step of a job sees the same files."""
        if name not in self._opened:
            self._opened[name] = self._declared(name)
        return self._opened[name]

    def _declared(self, name: str) -> DataFrame:
        raw_df = self.as_stored(name)
        self._check(name, raw_df)
        if not self._in_catalog:
            return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
        tz_columns = [column for column, dtype in raw_df.dtypes if dtype == "timestamp"]
        utc_df = raw_df.withColumns(
            {column: to_utc_ntz(column) for column in tz_columns}
        )
        return utc_df.select(*SCHEMAS[name].names)

    def _check(self, name: str, df: DataFrame) -> None:
        """Validate `df` against the declared schema, listing all mismatches in a SchemaError.

        Passing the schema to the reader is not enough: Spark would fill a missing column with nulls
        and detect a type mismatch only during execution.
        """
        actual_types = dict(df.dtypes)
        mismatches = []
        for column in SCHEMAS[name]:
            actual = actual_types.get(column.name)
            expected = column.dataType.simpleString()
            is_compatible = actual == expected or (actual, expected) == (
                "timestamp",
                "timestamp_ntz",
            )
            if actual is None:
                mismatches.append(f"column {column.name} is missing")
            elif not is_compatible and not self._is_folder_name(name, column.name):
                mismatches.append(
                    f"column {column.name} is {actual}, expected {expected}"
                )
        if mismatches:
            raise SchemaError(f"{name}: {'; '.join(mismatches)}")

    def _is_folder_name(self, name: str, column: str) -> bool:
        """Return whether `column` is a partition column in the table's folder layout.

        Partition values are stored as strings, regardless of the type Spark infers.
        """
        if self._in_catalog:
            return False
        parent_glob = self._path(name)
        while files.glob_exists(self.spark, f"{parent_glob}/*=*"):
            if files.glob_exists(self.spark, f"{parent_glob}/{column}=*"):
                return True
            parent_glob += "/*=*"
        return False
