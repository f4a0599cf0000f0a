"""A word-level suffix array over a shard of training texts, with vectorized pattern search."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

_UNKNOWN = -1
# Maximum number of words compared in one step: per pattern, and across all patterns.
_STRIDE, _STEP_WORDS = 256, 1 << 22


class SuffixArray:
    """A suffix array over the texts concatenated in `words` and delimited by `offsets`.

    Each text ends with a unique sentinel symbol, so matches never cross text boundaries.
    """

    def __init__(self, words: pa.Array, offsets: np.ndarray):
        encoded = words.dictionary_encode()
        sentinels = np.arange(len(offsets) - 1, dtype=np.int32)
        symbols = np.insert(
            encoded.indices.to_numpy() + len(sentinels), offsets[1:], sentinels
        )
        self._vocabulary = encoded.dictionary
        self._text_starts = offsets[:-1] + sentinels
        self._first_slots = np.append(0, np.cumsum(np.bincount(symbols)))
        self._symbols = np.pad(symbols, (0, _STRIDE))
        self.suffixes = sort_suffixes(symbols)

    def spell(self, words: pa.DictionaryArray) -> np.ndarray:
        """Encode query words with this shard's vocabulary. Patterns are slices of the result."""
        indices = pc.index_in(words.dictionary, value_set=self._vocabulary)
        symbols = pc.add(
            indices, pa.scalar(len(self._text_starts), pa.int32())
        ).fill_null(_UNKNOWN)
        query = symbols.to_numpy()[words.indices.to_numpy()]
        return np.pad(query, (0, _STRIDE), constant_values=_UNKNOWN)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map shard positions to text indices and word offsets within those texts."""
        text_indices = np.searchsorted(self._text_starts, positions, side="right") - 1
        return text_indices, positions - self._text_starts[text_indices]

    def longest_prefixes(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and one shard position of each pattern's longest matching prefix.

        The longest match is one of the two suffixes adjacent to the pattern's insertion point.
        """
        slots = self.bisect(query, starts, lengths)
        left, right = (
            self.suffixes.take(slots + shift, mode="clip") for shift in (-1, 0)
        )
        left_lcp, right_lcp = (
            self._shared(pos, query, starts, lengths) for pos in (left, right)
        )
        return np.maximum(left_lcp, right_lcp), np.where(
            left_lcp > right_lcp, left, right
        )

    def bisect(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        *,
        past: bool = False,
    ) -> np.ndarray:
        """Return each pattern's lower bound in `suffixes`, or exclusive upper bound if `past`."""
        first_words = query[starts]
        low = self._first_slots[np.maximum(first_words, 0)]
        high = self._first_slots[first_words + 1]
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            pos = self.suffixes[middle]
            start = starts[active]
            length = lengths[active]
            lcp = self._shared(pos, query, start, length)
            is_smaller = self._symbols[pos + lcp] < query[start + lcp]
            go_right = np.where(lcp == length, past, is_smaller)
            low[active[go_right]] = middle[go_right] + 1
            high[active[~go_right]] = middle[~go_right]
        return low

    def _shared(
        self,
        positions: np.ndarray,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pattern and its paired suffix."""
        lcp = np.zeros(len(starts), np.int64)
        active, width = np.arange(len(starts)), 2
        while len(active):
            windows = sliding_window_view(self._symbols, width)[
                positions[active] + lcp[active]
            ]
            mismatches = (
                windows
                != sliding_window_view(query, width)[starts[active] + lcp[active]]
            )
            n_matched = np.where(
                mismatches.any(axis=1), mismatches.argmax(axis=1), width
            )
            lcp[active] += n_matched
            active = active[(n_matched == width) & (lcp[active] < lengths[active])]
            width = min(2 * width, _STRIDE, _STEP_WORDS // (len(active) + 1) + 1)
        return np.minimum(lcp, lengths)


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes still tied (Larsson and Sadakane, "Faster
    suffix sorting", 2007).
    """
    size = len(symbols)
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    slots = tied = np.arange(size)
    keys, prefix_length = symbols, 1
    while len(tied):
        sort_indices = np.argsort(keys)
        tied = tied[sort_indices]
        keys = keys[sort_indices]
        order[slots] = tied
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[tied] = np.maximum.accumulate(np.where(is_group_start, slots, 0))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        slots, tied = slots[is_tied], tied[is_tied]
        keys = ranks[tied] * size + ranks[tied + prefix_length]
        prefix_length *= 2
    return order
