"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If two fingerprints differ in at most d bits and are split into d + k blocks, at least k blocks
match. Joining on every combination of k blocks therefore finds all similar pairs, and the join
verifies the Hamming distance (Manku, Jain and Das Sarma, "Detecting near-duplicates for web
crawling", 2007). Fingerprints are deduplicated first, so exact duplicates add no join cost.
Oversized buckets are not truncated: their remaining bits are repeatedly split into d + 1 blocks
until every bucket is within the size limit.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    struct,
    to_json,
    when,
)

from cancelmart.llm.batches import iter_text_slices
from cancelmart.llm.frames import document_key, pack_rows, text_or_empty, unpack_rows
from cancelmart.operators.graph import connected_components
from cancelmart.operators.joins import join_on, union_all
from cancelmart.storage import materialize

_BITS = 64
_SHINGLES_PER_STEP = 1 << 15


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprinting and matching settings. `key_blocks` and `bucket_size` only affect performance.

    Attributes:
        shingle_words: Words per shingle. Words are split on ASCII whitespace and A-Z is lowercased.
            A text with fewer words forms a single shingle.
        seed: XXH64 seed. A fingerprint bit is set if more than half of the shingle hashes set it.
        max_distance: Maximum Hamming distance at which two fingerprints match.
        key_blocks: Blocks per join key. Three gives 20 keys of about 32 bits, enough for billions
            of distinct fingerprints.
        bucket_size: Maximum number of fingerprints per bucket. Larger buckets are split further.
    """

    shingle_words: int = 3
    seed: int = 42
    max_distance: int = 3
    key_blocks: int = 3
    bucket_size: int = 1024

    def __post_init__(self) -> None:
        if self.bucket_size < 2**self.max_distance:
            raise ValueError(
                "buckets of up to 2 ** max_distance fingerprints cannot be split"
            )


def fingerprint(text: Column, config: SimHashConfig = SimHashConfig()) -> Column:
    """Return the text's SimHash as a signed 64-bit integer, or 0 if it is null or has no words."""

    @arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield pa.array(
                [_compute_fingerprint(text, config) for text in texts.to_pylist()],
                pa.int64(),
            )

    return simhash(text)


def group_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row, dropping other columns.

    `component_id` is the minimum id in the row's connected component, including its own, and is
    null only if all of those ids are null. Texts without words share fingerprint 0 and form one
    group. Matching uses only the full text, even for rows with the same id. Duplicate rows are
    preserved, and empty input produces empty output.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint(text_or_empty(), config).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints)
    min_ids = _get_min_per_component(fingerprints, col("doc_id"), config)
    return join_on(fingerprints, min_ids, ["fingerprint"]).select(
        "doc_id", "fingerprint", col("smallest").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the unmodified row with the minimum id from each `group_near_duplicates` group.

    Null ids sort last. Ties are broken deterministically by row content, so exactly one row per
    group is kept.
    """
    key = document_key()
    sort_key = struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", key.alias("key")
    )
    fingerprints = docs.select(
        sort_key.alias("rank"),
        fingerprint(text_or_empty(), config).alias("fingerprint"),
    )
    min_ranks = _get_min_per_component(materialize(fingerprints), col("rank"), config)
    keys_to_keep = min_ranks.filter(col("own") == col("smallest")).select(
        "smallest.key"
    )
    # Spark prunes duplicate rows before the shuffle, and the join reuses that shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(to_json(col("row").dropFields("text")))
    )
    deduplicated = (
        pack_rows(docs, key=key)
        .withColumn("place", row_number)
        .filter(col("place") == 1)
    )
    return unpack_rows(deduplicated.join(keys_to_keep, "key", "left_semi"))


def find_similar_pairs(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return all pairs (`node` < `other`) within `max_distance`, given distinct fingerprints."""
    blocks = _split_mask(-1, config.max_distance + config.key_blocks)
    table_masks = [
        sum(key_blocks) for key_blocks in combinations(blocks, config.key_blocks)
    ]
    bucket_rows = fingerprints.select(
        "fingerprint", explode(_mask_array(table_masks)).alias("table")
    )
    bucket_rows = bucket_rows.withColumn("mask", col("table"))
    pairs = []
    while True:
        bucket_rows = bucket_rows.withColumn(
            "bits", col("fingerprint").bitwiseAND(col("mask"))
        )
        bucket_sizes = bucket_rows.groupBy("table", "mask", "bits").count()
        oversized = materialize(
            bucket_sizes.filter(col("count") > config.bucket_size).drop("count")
        )
        if oversized.isEmpty():
            return union_all(
                [*pairs, _verify_candidate_pairs(bucket_rows, table_masks, config)]
            ).distinct()
        small_bucket_rows = join_on(
            bucket_rows, oversized, oversized.columns, "left_anti"
        )
        pairs.append(_verify_candidate_pairs(small_bucket_rows, table_masks, config))
        refined_mask = explode(
            _refine_mask(col("mask"), config.max_distance + 1)
        ).alias("mask")
        bucket_rows = join_on(bucket_rows, oversized, oversized.columns, "left_semi")
        bucket_rows = materialize(
            bucket_rows.select("fingerprint", "table", refined_mask).distinct()
        )


def _verify_candidate_pairs(
    bucket_rows: DataFrame, table_masks: list[int], config: SimHashConfig
) -> DataFrame:
    """Self-join small buckets, emitting each similar pair only from its first matching table."""
    diff_bits = col("node").bitwiseXOR(col("other"))
    first_matching_table = coalesce(
        *(
            when(diff_bits.bitwiseAND(mask) == 0, mask).cast("bigint")
            for mask in table_masks
        )
    )
    left, right = (
        bucket_rows.withColumnRenamed("fingerprint", name) for name in ("node", "other")
    )
    return (
        left.join(right, ["table", "mask", "bits"])
        .filter(col("node") < col("other"))
        .filter(bit_count(diff_bits) <= config.max_distance)
        .filter(col("table") == first_matching_table)
        .select("node", "other")
    )


def _get_min_per_component(
    fingerprints: DataFrame, value: Column, config: SimHashConfig
) -> DataFrame:
    """Return the minimum `value` for each `fingerprint` (`own`) and its component (`smallest`)."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(value).alias("own"))
    )
    components = connected_components(find_similar_pairs(nodes, config)).toDF(
        "fingerprint", "component"
    )
    min_values = (
        nodes.join(components, "fingerprint")
        .groupBy("component")
        .agg(F.min("own").alias("least"))
    )
    return nodes.join(
        join_on(components, min_values, ["component"]), "fingerprint", "left"
    ).select("fingerprint", "own", coalesce("least", "own").alias("smallest"))


def _mask_array(masks: list[int]) -> Column:
    return array(*(lit(mask).cast("bigint") for mask in masks))


def _split_mask(mask: int, n_blocks: int) -> list[int]:
    """Distribute the set bits of a signed 64-bit mask round-robin over `n_blocks` signed masks."""
    bits = [1 << position for position in range(_BITS - 1)] + [-1 << (_BITS - 1)]
    set_bits = [bit for bit in bits if mask & bit]
    return [sum(set_bits[block::n_blocks]) for block in range(n_blocks)]


def _refine_mask(mask: Column, n_blocks: int) -> Column:
    """Split the unset bits of `mask` into `n_blocks` blocks and return `mask` ORed with each."""

    @arrow_udf("array<bigint>")
    def extend_masks(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        refined_masks = [
            [m | block for block in _split_mask(~m, n_blocks)]
            for m in encoded.dictionary.to_pylist()
        ]
        return pa.array(refined_masks, pa.list_(pa.int64())).take(encoded.indices)

    return extend_masks(mask)


def _compute_fingerprint(text: bytes, config: SimHashConfig) -> int:
    words = text.lower().split()
    shingle_size = min(config.shingle_words, len(words))
    shingles = zip(
        *(islice(words, shift, None) for shift in range(shingle_size)), strict=False
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(config.seed))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(batch)
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )
