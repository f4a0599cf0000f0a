"""Predefined jobs that each apply one operator to a corpus and return per-document results.

The corpus directory contains `documents.parquet` (doc_id, text, lang, source), `labels.parquet`
(doc_id, quality, toxic) and `benchmark.parquet` (item_id, text). Documents flagged as `held_out`
are excluded from training, so they can be used to evaluate the classifiers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    nvl,
    sha2,
    size,
    transform,
)

from cancelmart.llm import bpe
from cancelmart.llm.boilerplate import remove_boilerplate
from cancelmart.llm.decontamination import with_contamination
from cancelmart.llm.language import fit_language_model, with_language
from cancelmart.llm.licenses import scan_licenses
from cancelmart.llm.quality import RuleEnsemble, fit_quality, with_quality
from cancelmart.llm.repetition import COUNT_COLUMNS, with_repetition
from cancelmart.llm.sanitization import TERM_KIND, with_private_spans
from cancelmart.llm.simhash import group_near_duplicates
from cancelmart.llm.token_files import read_tokens, write_tokens
from cancelmart.llm.toxicity import fit_toxicity, with_toxicity
from cancelmart.storage.scratch import new_scratch_path

END_OF_DOCUMENT = 2
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Count and locate the words in each document that are covered by benchmark 13-grams."""
    contamination = with_contamination(
        _read_texts(spark, location), read_table(spark, location, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_spans(col("matches"), "item_id").alias("matches"),
    )


def token_plane_export(
    spark: SparkSession, location: str, folder: str | None = None
) -> DataFrame:
    """Export the corpus as token files, by default to a new shared path, and read them back."""
    folder = folder or new_scratch_path(spark, "tokens")
    write_tokens(_read_texts(spark, location), folder, END_OF_DOCUMENT)
    tokens = read_tokens(spark, folder)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def language_identification(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language with a cosine score; `rejected` flags low confidence."""
    held_out = _in_fold(5, 0)
    model = fit_language_model(
        read_table(spark, location, "documents").filter(~held_out)
    )
    return with_language(_read_texts(spark, location), model).select(
        "doc_id",
        _held_out_flag(held_out),
        col("nearest_language").alias("lang_pred"),
        col("cosine").alias("score"),
        "rejected",
    )


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is at least MIN_TOXICITY."""
    texts = _read_texts(spark, location)
    held_out = _in_fold(3, 1)
    model = fit_toxicity(
        texts, _read_labels(spark, location, "toxic").filter(~held_out)
    )
    return _select_predictions(
        with_toxicity(texts, model), held_out, "toxicity", MIN_TOXICITY
    )


def train_quality_model(spark: SparkSession, location: str) -> RuleEnsemble:
    """Train the rule ensemble on an 80% split of the corpus's quality labels."""
    labels = _read_labels(spark, location, "quality").filter(~_in_fold(5, 0))
    return fit_quality(_read_texts(spark, location), labels)


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's probability of good quality and whether it is at least MIN_QUALITY."""
    scored = with_quality(
        _read_texts(spark, location), train_quality_model(spark, location)
    )
    return _select_predictions(scored, _in_fold(5, 0), "quality", MIN_QUALITY)


def bpe_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    return bpe.encode(_read_texts(spark, location), and_decode=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def file_licenses(spark: SparkSession, location: str) -> DataFrame:
    """Return the declared or inherited licence for each row of `files.parquet` (path, text)."""
    return scan_licenses(read_table(spark, location, "files"))


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Return per-document counts and spans of PII and of the terms that disclose it."""
    spans = col("spans")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    entity_spans = F.filter(spans, lambda span: span["kind"] != TERM_KIND)
    return with_private_spans(_read_texts(spark, location)).select(
        "doc_id",
        *map(count_spans, ["email", "ip", "card", "phone"]),
        sha2(_format_spans(entity_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(spans, "kind").alias("spans"),
        count_spans(TERM_KIND),
        sha2(nvl("sanitized", lit("")), 256).alias("sanitized_sha256"),
    )


def line_frequency_filter(spark: SparkSession, location: str) -> DataFrame:
    """Flag documents that pass the length, repetition and per-source boilerplate checks."""
    docs = read_table(spark, location, "documents").select("doc_id", "text", "source")
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return remove_boilerplate(with_repetition(docs), host="source").select(
        "doc_id",
        *COUNT_COLUMNS,
        failed.alias("base_failed"),
        (~failed & ~col("depleted")).alias("kept"),
        "n_removed_lines",
        "n_removed_words",
    )


def simhash_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(_read_texts(spark, location))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _read_texts(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "documents").select("doc_id", "text")


def _read_labels(spark: SparkSession, location: str, label_col: str) -> DataFrame:
    return read_table(spark, location, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check if `doc_id` hashes to `fold`. Null ids yield null and fall in neither split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def _held_out_flag(held_out: Column) -> Column:
    return nvl(held_out, lit(False)).alias("held_out")


def _select_predictions(
    scored: DataFrame, held_out: Column, score_col: str, threshold: float
) -> DataFrame:
    predicted = (col(score_col) >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _held_out_flag(held_out), col(score_col).alias("score"), predicted
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as comma-separated `<label>:<start>:<end>` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s[label_field], s["start"], s["end"])
    )
    return array_join(entries, ",")
