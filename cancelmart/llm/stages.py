"""Run corpus pipeline stages with checkpointing, so a restart resumes at the interrupted stage."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit

from cancelmart.llm.frames import text_or_empty
from cancelmart.llm.queries import read_table
from cancelmart.operators.joins import union_all
from cancelmart.storage import Warehouse, files

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

INPUT_TABLE = "documents"


def run_stages(
    stages: Sequence[Stage], location: str, warehouse: Warehouse
) -> DataFrame:
    """Run each stage, write its output to a table of the same name, and return the final output.

    Completed stages are skipped, and partially written tables are never read. The corpus must not
    change between runs. Raises `ValueError` if a table was built from a different corpus location
    or different upstream stages.
    """
    spark = warehouse.spark
    lineage = [location.rstrip("/")]
    docs = read_table(spark, location, INPUT_TABLE)
    for name, stage in stages:
        _record_or_check_lineage(warehouse, name, " > ".join(lineage))
        table = warehouse.table(name)
        if not table.exists():
            table.replace(stage(spark, docs, location))
        docs = table.read()
        lineage.append(name)
    return docs


def get_stage_sizes(
    stages: Sequence[Stage], location: str, warehouse: Warehouse
) -> DataFrame:
    """Count `documents` and `characters` for the input (`step` 0) and each completed `stage`."""
    results = {INPUT_TABLE: read_table(warehouse.spark, location, INPUT_TABLE)}
    tables = (warehouse.table(name) for name, _ in stages)
    results |= {table.name: table.read() for table in tables if table.exists()}
    return union_all(
        docs.select(
            lit(step).alias("step"),
            lit(name).alias("stage"),
            count("*").alias("documents"),
            coalesce(F.sum(length(text_or_empty())), lit(0)).alias("characters"),
        )
        for step, (name, docs) in enumerate(results.items())
    ).orderBy("step")


def _record_or_check_lineage(warehouse: Warehouse, name: str, lineage: str) -> None:
    """Record a stage table's lineage, or validate it against the one recorded by an earlier run."""
    spark = warehouse.spark
    lineage_path = f"{warehouse.root}/{name}/origin.txt"
    if not files.glob_exists(spark, lineage_path):
        files.create_text(spark, lineage_path, lineage)
    elif (recorded_lineage := files.read_text(spark, lineage_path)) != lineage:
        raise ValueError(
            f"{name} in {warehouse.root} was made from {recorded_lineage}, not from {lineage}"
        )
