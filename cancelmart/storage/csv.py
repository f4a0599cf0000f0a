"""Lossless UTF-8 CSV I/O with a header. Nulls are empty fields; empty strings are quoted ("")."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame as CSV to a new folder."""
    df.write.options(**_DIALECT).partitionBy(*partition_by).csv(folder)


def read(spark: SparkSession, paths: str | list[str], schema: StructType) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a header mismatch or malformed record."""
    # Spark also parses "" as null unless nullValue is a sentinel that never occurs in the data.
    reader = spark.read.options(**_DIALECT, multiLine=True, nullValue=uuid4().hex)
    return reader.csv(paths, schema, enforceSchema=False, mode="FAILFAST")
