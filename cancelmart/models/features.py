"""Feature helpers shared across models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, concat, lit

from cancelmart.sources import Sources


def build_tags(*columns: str) -> Column:
    """Build an array of 'column=value' tags, skipping null values."""
    tags = (concat(lit(f"{name}="), col(name).cast("string")) for name in columns)
    return array_compact(array(*tags))


def get_category_names(sources: Sources) -> DataFrame:
    """Return exactly one top-level `category_name` per `category_code`."""
    grouped = sources["part_categories"].groupBy("category_code")
    return grouped.agg(F.min("category_name").alias("category_name"))
