"""Detect benchmark text in a training corpus using suffix arrays and drop contaminated documents.

Each task builds suffix arrays over shards of its partition and binary-searches them for every
suffix of every benchmark item, so the search does not shuffle the corpus. The benchmark is
broadcast in size-limited blocks, and each block requires one pass over the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Word offsets
are zero-based and end offsets are exclusive. Null or empty text contains no words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
)

from cancelmart.llm.batches import flat_bytes, split_words, iter_text_slices
from cancelmart.llm.frames import document_key, pack_rows, text_or_empty, unpack_rows
from cancelmart.llm.suffix_array import SuffixArray
from cancelmart.operators.joins import join_on, union_all
from cancelmart.storage import materialize

# Maps each byte to its lowercase form, or to 0 if it is a word delimiter.
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0 for b in range(256)
).lower()
_MATCH_SCHEMA = (
    "n_words bigint, matches array<struct<start: bigint, end: bigint, item_id: string>>"
)


@dataclass(frozen=True)
class SearchConfig:
    """Contamination thresholds and memory limits.

    Attributes:
        window_words: Minimum match length in words. Shorter items must match in full.
        min_hit_percent: Minimum percentage of matched words that marks a document as contaminated.
        shard_bytes: Bytes of training text per suffix array. The array uses about 20 times as
            much memory.
        block_bytes: Bytes of benchmark text per broadcast. A larger item gets its own block.
    """

    window_words: int = 13
    min_hit_percent: float = 5
    shard_bytes: int = 4 << 20
    block_bytes: int = 8 << 20


def with_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Annotate each document with its overlap with the (`item_id`, `text`) rows of `benchmark_df`.

    Adds these columns:
        n_words: Number of words in the document.
        matches: Sorted (`start`, `end`, `item_id`) word spans covered by an item's windows.
        n_hit: Number of words covered by at least one span.
        item_ids: Sorted IDs of the matched items, as strings.
        contaminated: Whether the document meets the contamination threshold.

    Documents with no words are clean, as are all documents if the benchmark is empty. Rows sharing
    an `item_id` count as one item. Items with a null ID count toward `n_hit` but are omitted from
    `item_ids`.

    Text length is unlimited. Duplicate rows and null IDs are preserved, empty input produces empty
    output, and output columns overwrite input columns of the same name.
    """
    result_df = _find_contamination(docs_df, benchmark_df, config)
    return unpack_rows(
        result_df, **{name: col(name) for name in result_df.columns if name != "row"}
    )


def decontaminate(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return rows not flagged by `with_contamination`, unchanged. Rows are checked independently."""
    return unpack_rows(
        _find_contamination(docs_df, benchmark_df, config).filter(~col("contaminated"))
    )


def find_longest_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_words: int = 4,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find each benchmark suffix's longest exact match of at least `min_words` across all shards.

    Returns `item_id` (as a string), `item_start`, `n_words`, `doc_id` and `doc_start`. Ties are
    broken arbitrarily. The result is empty if either input is empty.
    """
    texts_df = docs_df.select("doc_id", text_or_empty().alias("text"))
    matches_df = union_all(
        materialize(_find_longest_in_block(texts_df, block, max(min_words, 1), config))
        for block in _iter_broadcast_blocks(benchmark_df, config.block_bytes)
    )
    return _get_longest_per_suffix(matches_df)


def _find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SearchConfig
) -> DataFrame:
    blocks = _iter_broadcast_blocks(benchmark_df, config.block_bytes)
    packed_df = pack_rows(
        docs_df, key=document_key(), found=_search_block(next(blocks), config)
    )
    matches = col("found.matches")
    extra_match_dfs = [
        materialize(
            docs_df.select(document_key().alias("key"), inline(block_result["matches"]))
        )
        for block_result in (_search_block(block, config) for block in blocks)
    ]
    if extra_match_dfs:
        extra_matches = collect_set(struct("start", "end", "item_id")).alias("further")
        packed_df = join_on(
            packed_df,
            union_all(extra_match_dfs).groupBy("key").agg(extra_matches),
            ["key"],
            "left",
        )
        matches = concat(matches, coalesce("further", array()))

    n_hit, n_words = col("n_hit"), col("n_words")
    return (
        packed_df.select("row", "found.n_words", sort_array(matches).alias("matches"))
        .withColumn("n_hit", _covered_length(col("matches")))
        .withColumn(
            "item_ids", sort_array(array_compact(array_distinct("matches.item_id")))
        )
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= config.min_hit_percent * n_words),
        )
    )


def _covered_length(spans: Column) -> Column:
    """Return the total length of the union of `spans`, which must be sorted by start offset."""

    def make_state(size: Column, max_end: Column) -> Column:
        return struct(
            size.cast("bigint").alias("size"), max_end.cast("bigint").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return make_state(
            acc["size"] + max_end - greatest(acc["reach"], span["start"]), max_end
        )

    return aggregate(spans, make_state(lit(0), lit(0)), merge_span)["size"]


def _iter_broadcast_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Lazily yield the benchmark as one or more broadcast lists of (id, text) pairs."""
    broadcast = benchmark_df.sparkSession.sparkContext.broadcast
    items_df = benchmark_df.select(
        col("item_id").cast("string"), text_or_empty().cast("binary")
    )
    block, size = [], 0
    for item_id, text in items_df.toLocalIterator():
        item_bytes = len(item_id or "") + len(text) + 1
        if block and size + item_bytes > block_bytes:
            yield broadcast(block)
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += item_bytes
    yield broadcast(block)


def _words(texts: pa.LargeBinaryArray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    data, offsets = flat_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    return split_words(normalized, offsets, normalized != 0)


class _BenchmarkSuffixes:
    """All suffixes of the items in a benchmark block, as arrays with one entry per suffix."""

    def __init__(self, block: list[tuple[str | None, bytes]], window_words: int):
        block = list(dict.fromkeys(block))
        words, bounds = _words(pa.array([text for _, text in block], pa.large_binary()))
        word_counts = np.diff(bounds)
        self.item_ids = pa.array([item_id for item_id, _ in block], pa.string())
        self.words = words.dictionary_encode()
        self.starts = np.arange(len(words))
        self.items = np.repeat(np.arange(len(block)), word_counts)
        self.offsets = self.starts - bounds[self.items]
        self.lengths = word_counts[self.items] - self.offsets
        self.windows = np.minimum(word_counts, window_words)[self.items]


def _search_block(block: Broadcast, config: SearchConfig) -> Column:
    """Return each text's word count and the spans that match items in one benchmark block."""

    @arrow_udf(_MATCH_SCHEMA)
    def search_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        queries = _BenchmarkSuffixes(block.value, config.window_words)
        for texts in iter_text_slices(batches, config.shard_bytes):
            words, bounds = _words(texts)
            shard = SuffixArray(words, bounds)
            positions, lengths, item_indices = _find_matching_spans(shard, queries)
            doc_indices, starts = shard.locate(positions)
            spans = pa.StructArray.from_arrays(
                [starts, starts + lengths, queries.item_ids.take(item_indices)],
                ["start", "end", "item_id"],
            )
            list_offsets = np.searchsorted(
                doc_indices, np.arange(len(texts) + 1)
            ).astype(np.int32)
            matches = pa.ListArray.from_arrays(list_offsets, spans)
            yield pa.StructArray.from_arrays(
                [np.diff(bounds), matches], ["n_words", "matches"]
            )

    return search_shards(text_or_empty())


def _find_matching_spans(shard: SuffixArray, queries: _BenchmarkSuffixes) -> np.ndarray:
    """Return the position, length and item index of each shard span covered by an item's windows.

    A benchmark suffix that matches at least a full window maps to one suffix array range, which
    lists every occurrence of that window. Items are expanded one at a time to bound memory usage.
    """
    word_ids = shard.spell(queries.words)
    match_lengths, _ = shard.longest_prefixes(word_ids, queries.starts, queries.lengths)
    match_indices = np.flatnonzero(match_lengths >= queries.windows)
    item_indices = queries.items[match_indices]
    windows = queries.windows[match_indices]
    low, high = (
        shard.bisect(word_ids, match_indices, windows, past=is_upper)
        for is_upper in (False, True)
    )

    spans = [np.empty((3, 0), np.int64)]
    for first, last in pairwise(
        [*np.flatnonzero(np.diff(item_indices, prepend=-1)), len(item_indices)]
    ):
        ranges = set(
            zip(low[first:last].tolist(), high[first:last].tolist(), strict=True)
        )
        positions = np.sort(
            np.concatenate([shard.suffixes[begin:end] for begin, end in ranges])
        )
        gaps = np.diff(positions) > windows[first]
        starts = positions[np.append(True, gaps)]
        ends = positions[np.append(gaps, True)] + windows[first]
        spans.append(
            np.stack([starts, ends - starts, np.full_like(starts, item_indices[first])])
        )
    spans = np.concatenate(spans, axis=1)
    return spans[:, np.argsort(spans[0])]


def _find_longest_in_block(
    texts_df: DataFrame, block: Broadcast, min_words: int, config: SearchConfig
) -> DataFrame:
    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = _BenchmarkSuffixes(block.value, config.window_words)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for shard_texts in iter_text_slices([batch["text"]], config.shard_bytes):
                shard = SuffixArray(*_words(shard_texts))
                word_ids = shard.spell(queries.words)
                match_lengths, positions = shard.longest_prefixes(
                    word_ids, queries.starts, queries.lengths
                )
                match_indices = np.flatnonzero(match_lengths >= min_words)
                doc_indices, starts = shard.locate(positions[match_indices])
                yield pa.record_batch(
                    {
                        "item_id": queries.item_ids.take(queries.items[match_indices]),
                        "item_start": queries.offsets[match_indices],
                        "n_words": match_lengths[match_indices],
                        "doc_id": doc_ids.take(doc_indices),
                        "doc_start": starts,
                    }
                )
                doc_ids = doc_ids[len(shard_texts) :]

    schema = (
        "item_id string, item_start bigint, n_words bigint, doc_id {}, doc_start bigint"
    )
    return _get_longest_per_suffix(
        texts_df.mapInArrow(
            search_shards, schema.format(dict(texts_df.dtypes)["doc_id"])
        )
    )


def _get_longest_per_suffix(matches_df: DataFrame) -> DataFrame:
    longest_match = F.max(struct("n_words", "doc_id", "doc_start")).alias("best")
    group_keys = ["item_id", "item_start"]
    return (
        matches_df.groupBy(*group_keys).agg(longest_match).select(*group_keys, "best.*")
    )
