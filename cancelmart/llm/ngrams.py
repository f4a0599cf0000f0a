"""Feature hashing for character n-grams."""

from dataclasses import dataclass

import numpy as np

_STEP_CHARS = 1 << 18
# Odd 32-bit multipliers with good bit mixing, taken from the golden ratio and MurmurHash3.
_ROLL = np.uint32(0x9E3779B1)
_SPREAD = np.uint32(0x85EBCA6B)


@dataclass(frozen=True)
class NGrams:
    """Hashes n-grams of the lengths in `orders` into 2 ** `bits` buckets."""

    orders: tuple[int, ...]
    bits: int

    @property
    def size(self) -> int:
        """The number of hash buckets."""
        return 1 << self.bits

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Pad `text` with a space at each end and return its sorted non-empty buckets and counts."""
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        if len(code_points) <= _STEP_CHARS:
            return np.unique(self._buckets(code_points), return_counts=True)
        counts = np.zeros(self.size, np.int64)
        for start in range(0, len(code_points), _STEP_CHARS):
            chunk = code_points[start : start + _STEP_CHARS + max(self.orders)]
            np.add.at(counts, self._buckets(chunk), 1)
        buckets = np.flatnonzero(counts)
        return buckets.astype(np.int32), counts[buckets]

    def _buckets(self, code_points: np.ndarray) -> np.ndarray:
        """Return the bucket of each n-gram that starts in the first `_STEP_CHARS` characters."""
        hashes = np.ones(len(code_points) + 1, np.uint32)
        selected_hashes = []
        for order in range(1, max(self.orders) + 1):
            hashes = (hashes[:-1] + code_points[order - 1 :]) * _ROLL
            hashes ^= hashes >> 15
            if order in self.orders:
                selected_hashes.append(hashes[:_STEP_CHARS])
        return ((np.concatenate(selected_hashes) * _SPREAD) >> (32 - self.bits)).view(
            np.int32
        )
