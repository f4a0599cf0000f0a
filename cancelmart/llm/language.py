"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Training
texts are clustered per language with spherical k-means, so different scripts, registers and very
short texts get their own centroids. A text is assigned the language of the centroid with the
highest cosine similarity, unless it is much farther away than that language's training texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lower,
    regexp_replace,
    trim,
    when,
    xxhash64,
)

from cancelmart.llm.batches import iter_decoded_slices
from cancelmart.llm.frames import pack_rows, text_or_empty, unpack_rows
from cancelmart.llm.ngrams import NGrams
from cancelmart.llm.sampling import sample_per_class
from cancelmart.storage import materialize

UNDETERMINED = "und"

Vector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting the centroids.

    Attributes:
        max_rows_per_language: Maximum number of labelled rows sampled per language.
        centroids_per_language: Number of clusters per language, capped at its number of texts.
        rejection_quantile, rejection_slack: A text is rejected if its cosine similarity is below
            `rejection_slack` times this quantile of the language's training similarities.
    """

    ngrams: NGrams = NGrams(orders=(1, 2, 3, 4), bits=16)
    max_rows_per_language: int = 2000
    centroids_per_language: int = 4
    iterations: int = 10
    rejection_quantile: float = 0.1
    rejection_slack: float = 0.4


@dataclass(frozen=True)
class LanguageModel:
    """Fitted classifier. Each column of `centroids` has a language and a maximum cosine distance."""

    ngrams: NGrams
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    max_distances: list[float]

    def nearest(self, normalized_text: str) -> tuple[str, float, bool]:
        """Return the nearest centroid's language, its cosine similarity and a rejection flag."""
        if not normalized_text or not self.languages:
            return UNDETERMINED, 0.0, True
        buckets, weights = _to_tfidf_vector(
            *self.ngrams.count(normalized_text), self.idf
        )
        cosines = weights @ self.centroids.take(buckets, axis=0)
        best_idx = int(cosines.argmax())
        cosine = min(float(cosines[best_idx]), 1.0)
        return (
            self.languages[best_idx],
            cosine,
            1 - cosine > self.max_distances[best_idx],
        )


def fit_language_model(
    examples_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, skipping rows with no label or no letters.

    Duplicates count once. If no valid rows remain, the model classifies every text as undetermined.
    """
    valid_df = examples_df.filter(
        col("lang").isNotNull() & text_or_empty().rlike(r"\p{L}")
    )
    labelled_df = valid_df.select(col("lang").cast("string").alias("label"), "text")
    sample_df = sample_per_class(labelled_df, config.max_rows_per_language)
    features_df = materialize(
        sample_df.select(
            "label", xxhash64("text").alias("lot"), _term_frequencies(config.ngrams)
        )
    )

    bucket_counts = (
        features_df.select(explode("tf.buckets").alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    bucket_counts = bucket_counts.toArrow()
    doc_freqs = np.zeros(config.ngrams.size)
    doc_freqs[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    idf = (1 + np.log((1 + features_df.count()) / (1 + doc_freqs))).astype(np.float32)

    def cluster_language(group: pa.Table) -> pa.Table:
        vectors = [
            _to_tfidf_vector(
                tf["buckets"].values.to_numpy(), tf["counts"].values.to_numpy(), idf
            )
            for tf in group.sort_by("lot")["tf"]
        ]
        centroids, cosines = _spherical_kmeans(vectors, config)
        min_cosine = config.rejection_slack * float(
            np.quantile(cosines, config.rejection_quantile)
        )
        return pa.table(
            [group["label"][:1], [1 - min_cosine], [centroids.T.tobytes()]],
            names=["label", "reach", "centroids"],
        )

    schema = "label string, reach double, centroids binary"
    fitted_rows = sorted(
        features_df.groupBy("label").applyInArrow(cluster_language, schema).collect()
    )
    clusters = [
        (label, max_distance, centroid)
        for label, max_distance, centroids in fitted_rows
        for centroid in np.frombuffer(centroids, np.float32).reshape(
            -1, config.ngrams.size
        )
    ]
    return LanguageModel(
        config.ngrams,
        idf,
        centroids=np.ascontiguousarray(
            np.transpose([centroid for _, _, centroid in clusters])
        ),
        languages=[label for label, _, _ in clusters],
        max_distances=[max_distance for _, max_distance, _ in clusters],
    )


def with_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `nearest_language`, `cosine`, `rejected` and `language` (`und` if rejected).

    Each text is classified as a whole. Null text and text with no letters get `und` in both language
    columns and a cosine similarity of 0. Ties between languages are broken alphabetically.

    Text length is unlimited. Duplicate rows and null IDs are preserved, empty input produces empty
    output, and output columns overwrite input columns of the same name.
    """

    @arrow_udf("language string, cosine double, rejected boolean")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = {
            "language": pa.string(),
            "cosine": pa.float64(),
            "rejected": pa.bool_(),
        }
        for texts in iter_decoded_slices(batches):
            yield pa.array(map(model.nearest, texts), pa.struct(fields))

    prediction = col("found")
    return unpack_rows(
        pack_rows(docs_df, found=classify(_normalized_text())),
        nearest_language=prediction["language"],
        cosine=prediction["cosine"],
        rejected=prediction["rejected"],
        language=when(prediction["rejected"], UNDETERMINED).otherwise(
            prediction["language"]
        ),
    )


def _normalized_text() -> Column:
    """Normalize `text` to lowercase, single-spaced words, or an empty string if it has no letters."""
    text = text_or_empty()
    words = trim(regexp_replace(lower(text), r"[^\p{L}\p{M}]+", " "))
    return when(text.rlike(r"\p{L}"), words).otherwise("")


def _term_frequencies(ngrams: NGrams) -> Column:
    @arrow_udf("buckets array<int>, counts array<bigint>")
    def count_ngrams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct(
            {"buckets": pa.list_(pa.int32()), "counts": pa.list_(pa.int64())}
        )
        for texts in iter_decoded_slices(batches):
            yield pa.array(map(ngrams.count, texts), result_type)

    return count_ngrams(_normalized_text()).alias("tf")


def _to_tfidf_vector(
    buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> Vector:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    return buckets, weights / np.linalg.norm(weights)


def _spherical_kmeans(
    vectors: list[Vector], config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit centroids as matrix columns and each vector's cosine similarity to the nearest.

    Centroids are initialized from the first vectors in the list.
    """
    clusters = [[vector] for vector in vectors[: config.centroids_per_language]]
    for _ in range(config.iterations + 1):
        centroids = np.stack(
            [
                _compute_unit_centroid(cluster, config.ngrams.size)
                for cluster in clusters
            ],
            axis=1,
        )
        cosines = np.stack(
            [weights @ centroids.take(buckets, axis=0) for buckets, weights in vectors]
        )
        assignments = cosines.argmax(axis=1)
        clusters = [
            [vectors[i] for i in np.flatnonzero(assignments == k)]
            for k in np.unique(assignments)
        ]
    return centroids, cosines.max(axis=1)


def _compute_unit_centroid(vectors: list[Vector], n_features: int) -> np.ndarray:
    total = np.zeros(n_features, np.float32)
    for buckets, weights in vectors:
        total[buckets] += weights
    return total / np.linalg.norm(total)
