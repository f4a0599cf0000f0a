"""Intermediate results stored in the shared checkpoint folder, where they survive executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cancelmart.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temp folder only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cancelmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/cancelmart-{purpose}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, so several steps can reuse it without recomputing.

    The data is written to a new folder, which is deleted when the Spark application exits.
    """
    folder = new_scratch_path(df.sparkSession, "rows")
    materialized_df = _materialize(df, folder)
    fs, path = files.resolve_path(df.sparkSession, folder)
    fs.deleteOnExit(path)
    return materialized_df


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Context manager that stores an iterative job's intermediate results and deletes them on exit.

    Writing a result truncates its lineage and, unlike checkpoint(), gives Spark accurate size
    statistics, so later joins are not planned on estimates compounded over all earlier steps.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "steps")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, path = files.resolve_path(self._spark, self._folder)
        fs.delete(path, True)

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and return a DataFrame that is valid until the context exits."""
        return _materialize(df, f"{self._folder}/{uuid4().hex}")
