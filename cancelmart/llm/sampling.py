"""Deterministic, size-limited sampling of labelled texts, independent of input partitioning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, col, pmod, xxhash64

from cancelmart.llm.frames import text_or_empty
from cancelmart.operators.joins import join_on
from cancelmart.operators.ranking import first_per_key
from cancelmart.storage import materialize

_HASH_RANGE = 1 << 53
_OVERSAMPLING = 1.25


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` distinct (`doc_id`, `label`) pairs and return `text` and `label`.

    Null ids and labels other than 0 and 1 are ignored. An id with both labels counts toward both
    classes, and an id with multiple texts uses the lexicographically smallest. Null text is treated
    as empty. Labels are sampled first and broadcast, so only the sampled texts are shuffled.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("label").cast("double").isin(0, 1)
    )
    distinct_labels = valid_labels.select("doc_id", col("label").cast("int")).distinct()
    matched_labels = join_on(
        distinct_labels, docs.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    sampled_labels = matched_labels.orderBy(
        xxhash64("doc_id"), "doc_id", "label"
    ).limit(max_rows)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return first_per_key(texts, ["doc_id", "label"], ["text"]).select("text", "label")


def sample_per_class(examples: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct (`label`, `text`) rows per label.

    Large classes are downsampled during the scan to slightly more than `max_rows` to limit the
    shuffle. The hash thresholds are materialized so Spark can decide whether to broadcast them.
    """
    examples = examples.select(
        "label", "text", pmod(xxhash64("text"), _HASH_RANGE).alias("lot")
    )
    fraction = _OVERSAMPLING * (max_rows + 100) / approx_count_distinct("lot")
    thresholds = examples.groupBy("label").agg(
        (fraction * _HASH_RANGE).alias("last_lot")
    )
    downsampled = examples.join(materialize(thresholds), "label").filter(
        "lot <= last_lot"
    )
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("lot", "text"))
    ranked = downsampled.distinct().withColumn("place", row_number)
    return ranked.filter(col("place") <= max_rows).select("label", "text")


def sort_deterministically(sample: DataFrame) -> DataFrame:
    """Repartition a size-limited sample into a single partition sorted by row hash.

    Required for reproducible fits: Spark ML generates random numbers and aggregates per partition.
    """
    return sample.repartition(1).sortWithinPartitions(xxhash64(*sample.columns))
