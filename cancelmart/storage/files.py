"""Helpers for small metadata files on any file system that Spark supports."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, uri: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a URI."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def names(spark: SparkSession, pattern: str, last: int | None = None) -> list[str]:
    """Return the sorted file names matching a glob, optionally only the final `last` entries."""
    fs, path = resolve_path(spark, pattern)
    statuses = fs.globStatus(path) or []
    start = 0 if last is None else max(len(statuses) - last, 0)
    return [
        statuses[index].getPath().getName() for index in range(start, len(statuses))
    ]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any file or folder."""
    return bool(names(spark, pattern, last=1))


def is_folder(spark: SparkSession, uri: str) -> bool:
    """Return whether an existing path is a folder."""
    fs, path = resolve_path(spark, uri)
    return fs.getFileStatus(path).isDirectory()


def size(spark: SparkSession, uri: str) -> int:
    """Return the total size in bytes of all files in a folder."""
    fs, path = resolve_path(spark, uri)
    return fs.getContentSummary(path).getLength()


def read_text(spark: SparkSession, uri: str) -> str:
    """Return the contents of a small text file."""
    fs, path = resolve_path(spark, uri)
    stream = fs.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, uri: str, text: str) -> None:
    """Atomically create a small text file. The file must not already exist."""
    fs, path = resolve_path(spark, uri)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(
            f"could not create {uri}; is another job writing the same table?"
        )
