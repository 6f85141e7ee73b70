"""Elias-Fano encoding of sorted integers, with vectorized lookups on the compressed data.

See Vigna, "Quasi-Succinct Indices" (2013).
"""

from typing import NamedTuple

import numpy as np

from starsift.llm.arrays import lengths_to_offsets

# Lookup table of the set bit positions in each byte value, least significant first.
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SET_BITS = np.argsort(1 - _BYTE_BITS, axis=1, kind="stable").astype(np.uint8).ravel()


class EliasFano(NamedTuple):
    """A sorted sequence of n integers up to u, stored in about 2 + log2(u / n) bits each.

    The low bits of all values are bit-packed in ``lows``. Value i also sets the bit in ``highs`` at
    position i plus its high bits. ``ones`` and ``zeros`` hold the cumulative bit counts before each
    word of ``highs``, and ``shape`` holds n and the number of low bits.
    """

    shape: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        size = len(values)
        max_value = int(values.max(initial=0))
        width = min(max((max_value // max(size, 1)).bit_length() - 1, 0), 56)
        bit_offsets = np.arange(size) * width
        low = (values & (1 << width) - 1).astype(np.uint64)
        shift = (bit_offsets & 63).astype(np.uint64)
        lows = np.zeros(size * width // 64 + 2, "<u8")
        np.add.at(lows, bit_offsets >> 6, low << shift)
        np.add.at(lows, (bit_offsets >> 6) + 1, low >> 1 >> 63 - shift)

        bits = np.zeros(((max_value >> width) + size) // 64 * 64 + 128, bool)
        bits[(values >> width) + np.arange(size)] = True
        highs = np.packbits(bits, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(highs)
        dtype = np.min_scalar_type(len(bits))
        ones, zeros = (
            lengths_to_offsets(counts).astype(dtype)
            for counts in (popcounts, 64 - popcounts)
        )
        return cls(np.array([size, width]), lows, highs, ones, zeros)

    @property
    def size(self) -> int:
        return int(self.shape[0])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        return self._select(positions, True) - positions << self.shape[1] | self._low(
            positions
        )

    def find(self, values: np.ndarray) -> np.ndarray:
        """Return the first position of each value, or -1 if it is absent.

        Narrows the search to entries with the same high bits, then binary searches their low bits
        for the lower bound and checks it for an exact match.
        """
        width = int(self.shape[1])
        high = np.minimum(values >> width, int(self.zeros[-1]) - 1)
        low = values & (1 << width) - 1
        start = np.where(
            high > 0, self._select(np.maximum(high - 1, 0), False) + 1 - high, 0
        )
        end = self._select(high, False) - high
        limit = end.copy()
        active = np.flatnonzero(start < limit)
        while len(active):
            middle = start[active] + limit[active] >> 1
            too_low = self._low(middle) < low[active]
            start[active] = np.where(too_low, middle + 1, start[active])
            limit[active] = np.where(too_low, limit[active], middle)
            active = active[start[active] < limit[active]]
        return np.where((start < end) & (self._low(start) == low), start, -1)

    def _low(self, positions: np.ndarray) -> np.ndarray:
        width = int(self.shape[1])
        unaligned_words = np.ndarray(
            self.lows.nbytes - 7, "<i8", self.lows, strides=(1,)
        )
        bit_offsets = positions * width
        return unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << width) - 1

    def _select(self, ranks: np.ndarray, bit: bool) -> np.ndarray:
        """For each zero-based rank k, return the position of the k-th ``bit`` in ``highs``."""
        prefix_counts = self.ones if bit else self.zeros
        word_indices = (
            np.searchsorted(prefix_counts, ranks.astype(prefix_counts.dtype), "right")
            - 1
        )
        bits = self.highs[word_indices] if bit else ~self.highs[word_indices]
        remaining = (ranks - prefix_counts[word_indices]).astype(np.uint8)
        skipped = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            lower_count = np.bitwise_count(bits & (1 << half_width) - 1)
            in_upper_half = (remaining >= lower_count).view(np.uint8)
            remaining -= lower_count * in_upper_half
            skipped += half_width * in_upper_half
            bits >>= half_width * in_upper_half
        return word_indices * 64 + (
            skipped + _SET_BITS[(bits.view(np.int64) & 255) * 8 + remaining]
        )
