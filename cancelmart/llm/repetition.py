"""Per-document word, symbol and repetition counts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cancelmart.llm.batches import flat_bytes, split_words, iter_text_slices
from cancelmart.llm.frames import text_or_empty, with_struct_fields

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def with_repetition(docs: DataFrame, ngram_size: int = 5) -> DataFrame:
    """Add five exact counts computed over the full text; all are 0 for null or empty text.

    - `n_words`: words, delimited by ASCII whitespace.
    - `word_chars`: total code points in those words.
    - `n_symbols`: occurrences of the characters `#*$%&|<>`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by n-grams of `ngram_size` words that occur at least twice.

    Supports texts of any length and preserves duplicate rows and null ids. Empty input produces
    empty output. Output columns overwrite input columns of the same name.
    """

    @arrow_udf(", ".join(f"{name} bigint" for name in COUNT_COLUMNS))
    def compute_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            data, byte_offsets = flat_bytes(texts)
            in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
            words, word_offsets = split_words(data, byte_offsets, in_word)
            counts = [
                np.diff(word_offsets),
                np.diff(byte_offsets)
                - _count_per_text(~in_word | (data & 0xC0 == 0x80), byte_offsets),
                _count_per_text(_IS_SYMBOL[data], byte_offsets),
                np.array([_count_duplicate_lines(text) for text in texts.to_pylist()]),
                _count_per_text(
                    _mark_repeated_windows(words, word_offsets, ngram_size),
                    word_offsets,
                ),
            ]
            yield pa.StructArray.from_arrays(counts, COUNT_COLUMNS)

    return with_struct_fields(docs, compute_counts(text_or_empty()))


def _count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _mark_repeated_windows(
    words: pa.Array, word_offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a boolean mask of the words covered by n-grams that repeat within a text.

    Candidates are extended one word at a time, and unique prefixes are pruned at each step.
    """
    word_ids = words.dictionary_encode().indices.to_numpy()
    text_ids = np.repeat(np.arange(len(word_offsets) - 1), np.diff(word_offsets))
    starts = np.flatnonzero(
        np.arange(len(words)) + ngram_size <= word_offsets[text_ids + 1]
    )
    group_ids = text_ids[starts]
    for shift in range(ngram_size):
        prefix_keys = pa.array(
            group_ids.astype(np.int64) * len(words) + word_ids[starts + shift]
        )
        group_ids = prefix_keys.dictionary_encode().indices.to_numpy()
        is_duplicate = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_duplicate]
        group_ids = group_ids[is_duplicate]
    mask = np.zeros(len(words), bool)
    for shift in range(ngram_size):
        mask[starts + shift] = True
    return mask
