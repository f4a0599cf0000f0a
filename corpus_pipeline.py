"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, sanitize and tokenize.

Each stage takes a Spark session, the previous stage's output, and the corpus directory containing
`labels` and `benchmark`. All stages but the last preserve their input columns, including extra
columns with any name. Every stage processes texts of any length without truncation and returns an
empty DataFrame for empty input. Null ids are treated like any other id, and only the deduplication
stage removes duplicate rows.

When run as `spark-submit corpus_pipeline.py CORPUS WAREHOUSE`, the pipeline saves each stage's
output. If it is interrupted, the same command resumes after the last completed stage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from cancelmart.llm import bpe
from cancelmart.llm.decontamination import decontaminate
from cancelmart.llm.frames import pack_rows, text_or_empty, unpack_rows
from cancelmart.llm.quality import drop_low_quality
from cancelmart.llm.queries import MIN_QUALITY, train_quality_model, read_table
from cancelmart.llm.sanitization import sanitize
from cancelmart.llm.simhash import drop_near_duplicates
from cancelmart.llm.stages import run_stages, get_stage_sizes
from cancelmart.session import build_session
from cancelmart.storage import Warehouse, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a model trained on `labels`. Null text scores as empty."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir), MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per SimHash cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts with no words are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in `text` and recompute `n_chars` if present. Both are null for null text."""
    masked = sanitize(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add packed token `ids`, `n_tokens` and a `round_trips` flag. Null text yields no tokens."""
    text = col("text")
    encoded = bpe.encode(pack_rows(docs, text=text_or_empty()), and_decode=True)
    return unpack_rows(
        encoded,
        ids=col("ids"),
        n_tokens=col("n_tokens"),
        round_trips=col("decoded") == text,
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", remove_benchmark_text),
    ("pii_sanitization", mask_personal_data),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each output as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the stages that a warehouse still lacks, and print how much text each one left."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder of `documents`, `labels` and `benchmark`"
    )
    parser.add_argument(
        "warehouse", help="a shared folder that gets one table per stage"
    )
    options = parser.parse_args(arguments)

    warehouse = Warehouse(build_session(), options.warehouse)
    run_stages(STAGES, options.corpus, warehouse)
    get_stage_sizes(STAGES, options.corpus, warehouse).show(truncate=False)


if __name__ == "__main__":
    main()
