"""Rollups over hierarchies in which an item can belong to multiple nodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, when


def expand_hierarchy(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Explode each row into one row per hierarchy node, from the root (`depth` 0) to the leaf.

    Levels below a node's depth are null. An item that appears twice under a node is deduplicated
    for that node, so summing over the result avoids the double counting of a plain rollup.
    """
    depth = explode(sequence(lit(0), lit(len(levels))))
    masked_levels = {
        level: when(col("depth") > position, col(level))
        for position, level in enumerate(levels)
    }
    return df.withColumn("depth", depth).withColumns(masked_levels).distinct()
