"""A toxicity classifier: logistic regression over character n-grams with naive Bayes scaling.

Each n-gram that a text contains is a feature whose value is the n-gram's log-count ratio between
toxic and clean training texts (Wang and Manning, "Baselines and bigrams", 2012). Spark counts the
n-grams and fits the weights; scoring is one pass without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    log,
    lower,
    regexp_replace,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cancelmart.llm.batches import iter_decoded_slices
from cancelmart.llm.frames import text_or_empty
from cancelmart.llm.ngrams import NGrams
from cancelmart.llm.sampling import sort_deterministically, sample_labelled_docs
from cancelmart.storage import Scratch

# Type tag for sparse vectors in Spark ML's VectorUDT struct.
_SPARSE_VECTOR_TYPE = 0


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the classifier.

    Attributes:
        max_rows: maximum size of the labelled sample.
        smoothing: pseudo-count per n-gram, split between the classes in proportion to their sizes.
        min_evidence: minimum G statistic to keep an n-gram; 15.1 means p < 0.0001. Without this
            threshold, noise from rare n-grams would accumulate with text length.
        penalty: L2 penalty on the weights, relative to the summed loss. Clean texts have sample
            weight 1, and toxic texts are weighted so that both classes have the same total weight.
    """

    ngrams: NGrams = NGrams(orders=(4, 6, 8), bits=22)
    max_rows: int = 20_000
    smoothing: float = 1.0
    min_evidence: float = 15.1
    penalty: float = 20.0
    iterations: int = 60


@dataclass(frozen=True)
class ToxicityModel:
    """Log-count ratios and fitted weights for the discriminative n-gram hash `buckets`."""

    ngrams: NGrams
    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on (`doc_id`, `label`) rows (1 is toxic); see `sample_labelled_docs` for edge cases.

    If no feature is discriminative, the model predicts the smoothed fraction of toxic labels for
    every text, or 0.5 if there are no labels.
    """
    with Scratch(docs.sparkSession) as scratch:
        sample = sample_labelled_docs(docs, labels, training.max_rows)
        sample = scratch.save(sample.select("label", _normalized_text().alias("text")))
        n_rows, n_toxic = sample.agg(count("*"), count_if(col("label") == 1)).first()
        buckets, ratios = np.empty(0, np.int64), np.empty(0)
        if 0 < n_toxic < n_rows:
            counts = scratch.save(_count_texts_per_bucket(sample, training.ngrams))
            buckets, ratios = _compute_log_count_ratios(counts, training)
        if not len(buckets):
            prior_log_odds = math.log((n_toxic + 1) / (n_rows - n_toxic + 1))
            return ToxicityModel(
                training.ngrams, buckets, ratios, np.empty(0), prior_log_odds
            )

        n_clean = n_rows - n_toxic
        class_weight = when(col("label") == 1, n_clean / n_toxic).otherwise(1.0)
        examples = _build_scaled_features(sample, training.ngrams, buckets, ratios)
        model = LogisticRegression(
            weightCol="weight",
            regParam=training.penalty / (2 * n_clean),
            standardization=False,
            maxIter=training.iterations,
            tol=1e-4,
        ).fit(sort_deterministically(examples).withColumn("weight", class_weight))
    weights = model.coefficients.toArray()
    return ToxicityModel(training.ngrams, buckets, ratios, weights, model.intercept)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` score from 0 to 1, based only on each document's full text.

    Null and empty texts have no features and are scored from the intercept alone.

    Texts may have any length. Duplicate rows and null ids are preserved, empty input produces empty
    output, and an existing `toxicity` column is overwritten.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coefs = np.zeros(model.ngrams.size, np.float32)
        coefs[model.buckets] = model.ratios * model.weights
        for texts in iter_decoded_slices(batches):
            sums = [
                coefs[model.ngrams.count(text)[0]].sum(dtype=np.float64)
                for text in texts
            ]
            yield pa.array((1 + np.tanh((np.array(sums) + model.intercept) / 2)) / 2)

    return docs.withColumn("toxicity", score(_normalized_text()))


def _normalized_text() -> Column:
    return regexp_replace(lower(text_or_empty()), r"[\t-\r]", " ")


def _count_texts_per_bucket(sample: DataFrame, ngrams: NGrams) -> DataFrame:
    """Compute the `clean` and `toxic` document frequencies of each n-gram hash `bucket`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, ngrams.size), np.int32)
        for batch in batches:
            labels = iter(batch["label"].to_pylist())
            for texts in iter_decoded_slices([batch["text"]]):
                for text in texts:
                    counts[next(labels)][ngrams.count(text)[0]] += 1
        nonempty_buckets = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
        for chunk in np.array_split(nonempty_buckets, 16):
            yield pa.record_batch(
                [chunk, *counts[:, chunk]], ["bucket", "clean", "toxic"]
            )

    partial = sample.mapInArrow(count_partition, "bucket int, clean int, toxic int")
    return partial.groupBy("bucket").agg(
        *(F.sum(name).alias(name) for name in ("clean", "toxic"))
    )


def _compute_log_count_ratios(
    counts: DataFrame, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted buckets that pass the G-test, and their log-count ratios."""
    clean, toxic = col("clean"), col("toxic")
    total_clean, total_toxic = counts.agg(F.sum(clean), F.sum(toxic)).first()
    share = ((total_toxic or 0) + 1) / ((total_toxic or 0) + (total_clean or 0) + 2)

    def compute_g_term(observed: Column, expected_share: float) -> Column:
        expected = (clean + toxic) * expected_share
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)

    ratio = log(
        (toxic / share + training.smoothing)
        / (clean / (1 - share) + training.smoothing)
    )
    g_stat = compute_g_term(toxic, share) + compute_g_term(clean, 1 - share)
    selected = counts.where(g_stat >= training.min_evidence).select(
        "bucket", ratio.alias("ratio")
    )
    selected = selected.toArrow().sort_by("bucket")
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _build_scaled_features(
    sample: DataFrame, ngrams: NGrams, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return each text's `label` and sparse `features`: the ratios of the `buckets` it contains."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_to_index = np.full(ngrams.size, -1, np.int32)
        bucket_to_index[buckets] = np.arange(len(buckets))

        def to_sparse_vector(text: str) -> tuple:
            indices = bucket_to_index[ngrams.count(text)[0]]
            indices = indices[indices >= 0]
            return _SPARSE_VECTOR_TYPE, len(buckets), indices, ratios[indices]

        for batch in batches:
            labels = batch["label"]
            for texts in iter_decoded_slices([batch["text"]]):
                vectors = pa.array(
                    map(to_sparse_vector, texts), to_arrow_type(VectorUDT())
                )
                yield pa.record_batch(
                    {"label": labels[: len(texts)], "features": vectors}
                )
                labels = labels[len(texts) :]

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return sample.mapInArrow(vectorize, schema)
