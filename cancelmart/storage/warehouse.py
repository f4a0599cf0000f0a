"""Versioned Parquet tables, committed atomically with one manifest (`Receipt`) per run.

    <warehouse>/<table>/data/<id>/       immutable output of one write attempt
    <warehouse>/<table>/runs/<run>.json  manifest of the table's data folders as of that run

A run writes its data first and its manifest last, and readers use the latest manifest. Readers
therefore never see a partial write, and an interrupted run can safely be retried. Each table must
have one writer at a time. Every thousandth run starts a new manifest folder, `runs-00001` and so
on, so finding the latest manifest does not require listing them all.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cancelmart.storage import files
from cancelmart.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Maximum number of data folders in a table after an append, excluding partitions.
MAX_FOLDERS = 16

_COMMITS_PER_FOLDER = 1000


class MissingTableError(LookupError):
    """Raised when reading a table or table version that has not been committed."""


@dataclass(frozen=True)
class Receipt:
    """A manifest of data folders, relative to the warehouse root, and their schema."""

    folders: list[str]
    schema: dict

    @property
    def struct(self) -> StructType:
        """The schema as a Spark StructType."""
        return StructType.fromJson(self.schema)


class Warehouse:
    """A folder of tables. `root` defaults to a new folder in the shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "warehouse")
        if not root:
            log.info("no warehouse was named; tables go to %s", self.root)

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        return Table(self.spark, self.root, name)

    def unused_folders(self, keep_runs: int) -> list[str]:
        """List data folders and partitions unreferenced by any table's last `keep_runs` versions.

        Nothing is deleted. Call only while no job is writing, or uncommitted data is listed too.
        """
        if keep_runs < 1:
            raise ValueError("at least the current version of each table must be kept")
        existing, referenced = set(), set()
        tables = map(self.table, files.names(self.spark, f"{self.root}/*"))
        for table in filter(Table.exists, tables):
            data_folders = files.names(self.spark, f"{self.root}/{table.name}/data/*")
            existing.update(f"{table.name}/data/{folder}" for folder in data_folders)
            for run in table.finished_runs(last=keep_runs):
                referenced.update(table.receipt(run).folders)
        for folder in existing & {
            partition.rpartition("/")[0] for partition in referenced
        }:
            existing.remove(folder)
            partitions = files.names(self.spark, f"{self.root}/{folder}/*=*")
            existing.update(f"{folder}/{partition}" for partition in partitions)
        return [f"{self.root}/{folder}" for folder in sorted(existing - referenced)]


@dataclass(frozen=True)
class Table:
    """A versioned table. Runs are numbered from 1; rewriting a committed run is a no-op."""

    spark: SparkSession
    root: str
    name: str

    def finished_runs(self, last: int | None = None) -> list[int]:
        """Return committed run numbers in ascending order, optionally only the latest `last`."""
        table_path, names = f"{self.root}/{self.name}", []
        folders = files.names(self.spark, f"{table_path}/runs*")
        while folders and (last is None or len(names) < last):
            remaining = None if last is None else last - len(names)
            names = (
                files.names(
                    self.spark, f"{table_path}/{folders.pop()}/*.json", remaining
                )
                + names
            )
        return [int(name.removesuffix(".json")) for name in names]

    def has_finished(self, run: int | None) -> bool:
        """Return whether a run is committed. None means the next run and returns False."""
        return run is not None and files.glob_exists(
            self.spark, self._receipt_path(run)
        )

    def last_run(self) -> int:
        """Return the latest committed run number, or 0 if there is none."""
        return max(self.finished_runs(last=1), default=0)

    def exists(self) -> bool:
        """Return whether any run has been committed."""
        return self.last_run() > 0

    def receipt(self, run: int | None = None) -> Receipt:
        """Return the manifest of a committed run, by default the latest."""
        run = self.last_run() if run is None else run
        if not run:
            raise MissingTableError(
                f"table {self.name} has not been built in {self.root}"
            )
        if not self.has_finished(run):
            raise MissingTableError(f"table {self.name} was not written by run {run}")
        payload = json.loads(files.read_text(self.spark, self._receipt_path(run)))
        return Receipt(payload["folders"], payload["schema"])

    def read(self, run: int | None = None) -> DataFrame:
        """Read the table snapshot as of a run, by default the latest."""
        return self._scan(self.receipt(run))

    def read_added(self, run: int) -> DataFrame:
        """Read only the rows written by the given run."""
        manifest = self.receipt(run)
        return self._scan(Receipt(manifest.folders[-1:], manifest.schema))

    def replace(
        self, df: DataFrame, run: int | None = None, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with `df`."""
        if not self.has_finished(run):
            self.finish(self.write_data(df, partition_by), run)

    def append(self, df: DataFrame, run: int | None = None) -> None:
        """Append `df` to the table, leaving existing rows unchanged."""
        if not self.has_finished(run):
            self.finish(self.write_data(df), run, keep_stored=True)

    def write_data(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Receipt:
        """Stage `df` in a new data folder, invisible to readers until `finish` commits it."""
        folder = f"{self.name}/data/{uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.root}/{folder}")
        return Receipt([folder], df.schema.jsonValue())

    def write_partitions(self, df: DataFrame, partition_expr: Column) -> Receipt:
        """Stage `df` partitioned by `partition_expr`, so partitions can be retained separately."""
        (folder,) = self.write_data(
            df.withColumn("part", partition_expr), ["part"]
        ).folders
        partitions = files.names(self.spark, f"{self.root}/{folder}/part=*")
        return Receipt(
            [f"{folder}/{name}" for name in partitions], df.schema.jsonValue()
        )

    def finish(
        self, staged: Receipt, run: int | None = None, *, keep_stored: bool = False
    ) -> None:
        """Commit staged data by writing the manifest for `run`, by default the next run."""
        last_run = self.last_run()
        run = last_run + 1 if run is None else run
        if run <= last_run:
            raise ValueError(
                f"table {self.name} is at run {last_run} and cannot take run {run}"
            )
        folders = staged.folders
        if keep_stored and last_run:
            previous = self.receipt(last_run)
            if previous.struct.simpleString() != staged.struct.simpleString():
                raise ValueError(
                    f"the new rows do not have the columns of table {self.name}"
                )
            folders = self._folded(previous) + folders
        manifest = Receipt(folders, staged.schema)
        files.create_text(
            self.spark, self._receipt_path(run), json.dumps(asdict(manifest))
        )

    def expose(self, schema: str) -> None:
        """Point the catalog view `<schema>.<table>` at the latest version, for SQL consumers."""
        pattern = f"{self.root}/{{{','.join(self.receipt().folders)}}}"
        view = ".".join(map(_quote_identifier, [*schema.split("."), self.name]))
        # CREATE OR REPLACE would drop the view first, making it briefly unavailable to readers.
        command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
        self.spark.sql(
            f"{command} VIEW {view} AS SELECT * FROM parquet.{_quote_identifier(pattern)}"
        )

    def _folded(self, manifest: Receipt) -> list[str]:
        """Return the manifest's folders, compacting the newest into one if MAX_FOLDERS is reached.

        An older folder is included only once the newer ones add up to at least its size. This
        limits write amplification: a row is rewritten a few times in total, not on every run.
        """
        partitions = [folder for folder in manifest.folders if "/part=" in folder]
        retained = manifest.folders[len(partitions) :]
        if len(retained) < MAX_FOLDERS:
            return manifest.folders
        sizes = {
            folder: files.size(self.spark, f"{self.root}/{folder}")
            for folder in retained
        }
        retained, to_compact = (
            retained[: MAX_FOLDERS // 2],
            retained[MAX_FOLDERS // 2 :],
        )
        while retained and sizes[retained[-1]] <= sum(map(sizes.get, to_compact)):
            to_compact.append(retained.pop())
        compacted = self.write_data(self._scan(Receipt(to_compact, manifest.schema)))
        return partitions + retained + compacted.folders

    def _receipt_path(self, run: int) -> str:
        folder_index = run // _COMMITS_PER_FOLDER
        folder = f"runs-{folder_index:05d}" if folder_index else "runs"
        return f"{self.root}/{self.name}/{folder}/{run:08d}.json"

    def _scan(self, manifest: Receipt) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in manifest.folders]
        return self.spark.read.schema(manifest.struct).parquet(*paths)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
