"""DataFrame helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    lit,
    nvl,
    sha2,
    struct,
    unhex,
)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of `text`, for use as a join or grouping key."""
    return unhex(sha2(text, 256))


def document_key() -> Column:
    """Hash `doc_id` and `text` into a non-null join key that distinguishes duplicate texts by ID."""
    return digest(concat_ws("\n", nvl(col("doc_id").cast("string"), lit("")), "text"))


def with_optimizer_barrier(expr: Column) -> Column:
    """Prevent Spark from inlining `expr` into downstream filters. Use at most once per select."""
    return explode_outer(array(expr))


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct and add `columns` without name collisions."""
    return df.select(struct("*").alias("row"), *_alias_columns(columns))


def unpack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Undo `pack_rows` and append `columns`, overwriting input columns of the same name."""
    passthrough_cols = [
        name for name in df.schema["row"].dataType.names if name.lower() not in columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        *_alias_columns(columns)
    )


def get_struct_fields(df: DataFrame, struct_name: str) -> dict[str, Column]:
    """Return the fields of a struct column, keyed by name."""
    return {
        name: col(struct_name)[name] for name in df.schema[struct_name].dataType.names
    }


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as top-level columns."""
    packed_df = pack_rows(df, result=struct_col)
    return unpack_rows(packed_df, **get_struct_fields(packed_df, "result"))


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
