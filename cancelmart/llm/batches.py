"""Helpers for processing Arrow text batches as flat byte arrays, sliced to bound task memory."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def iter_text_slices(
    batches: Iterable[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.LargeBinaryArray]:
    """Yield slices of whole texts, in order, each at most `slice_bytes` plus one text in size.

    Nulls become empty texts.
    """
    for batch in batches:
        texts = batch.cast(pa.large_binary()).fill_null(b"")
        end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
        slice_starts = np.flatnonzero(np.diff(end_offsets // slice_bytes, prepend=-1))
        for start, end in pairwise([*slice_starts, len(texts)]):
            yield texts[start:end]


def iter_decoded_slices(batches: Iterable[pa.Array]) -> Iterator[list[str]]:
    """Yield `iter_text_slices` output as Python strings, replacing invalid UTF-8 with U+FFFD."""
    for texts in iter_text_slices(batches):
        yield [text.decode(errors="replace") for text in texts.to_pylist()]


def flat_bytes(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets: each text's start, then the total length."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split `data` into the values between consecutive offsets; the inverse of `flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return the byte runs selected by `word_mask`, and `offsets` converted to word offsets."""
    is_word_start = word_mask.copy()
    is_word_start[1:] &= ~word_mask[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = word_mask[text_starts]
    word_bytes = data[word_mask]
    words = split_at_offsets(
        word_bytes, np.append(np.flatnonzero(is_word_start[word_mask]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)
