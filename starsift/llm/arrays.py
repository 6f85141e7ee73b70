"""Arrow and NumPy helpers for work inside tasks: slices, words, shingles and compact integers."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tasks work on about this much text at a time, which bounds their temporary arrays.
SLICE_BYTES = 4 * 1024**2

# Arrays of this many numbers stay in the processor's cache, where work on them is twice as fast.
CHUNK_SIZE = 2**15


class EncodedWords(NamedTuple):
    """The words of many texts in one run: ``names[codes]``, of which a text has ``lengths[i]``."""

    codes: np.ndarray
    names: pa.Array
    lengths: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.names)[self.codes]


class Lists(NamedTuple):
    """Many lists in one array: the i-th is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def views(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def where(self, keep: np.ndarray) -> "Lists":
        kept = np.flatnonzero(keep)
        return Lists(self.values[kept], np.searchsorted(kept, self.offsets))

    def as_sets(self) -> "Lists":
        """Every list in ascending order and without repeats."""
        ordered = Lists(self.values.copy(), self.offsets)
        for values in ordered.views():
            values.sort()
        is_new = is_run_start(ordered.values)
        is_new[self.offsets[self.offsets < len(is_new)]] = True
        return ordered.where(is_new)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """The raw bytes of every list."""
        ends = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [None, ends.buffers()[1], pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(ends) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, as many as its length, in one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first or differs from the one before it."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The sorted distinct rows of columns of natural numbers, and each row's place among them."""
    key = np.zeros(len(columns[0]), np.int64)
    for values in columns:
        width = int(values.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * width >= 2**63:
            key = np.unique(key, return_inverse=True)[1]
        key *= width
        key += values
    order = np.argsort(key)
    is_new = is_run_start(key.take(order))
    places = np.empty_like(order)
    places[order] = np.cumsum(is_new, dtype=np.min_scalar_type(len(key))) - 1
    firsts = order[is_new]
    return [values.take(firsts) for values in columns], places


def count_distinct_rows(
    columns: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """The ``distinct_rows`` and how often each occurs. Rows that fit one number sort as such."""
    widths = [int(values.max(initial=0)).bit_length() for values in columns]
    if sum(widths) > 63:
        distinct, places = distinct_rows(columns)
        return distinct, np.bincount(places)
    shifts = [sum(widths[at + 1 :]) for at in range(len(widths))]
    keys = sum(
        values.astype(np.int64) << shift for values, shift in zip(columns, shifts)
    )
    keys, counts = np.unique(keys, return_counts=True)
    return [
        keys >> shift & (1 << width) - 1 for shift, width in zip(shifts, widths)
    ], counts


def slice_by_size(sizes: np.ndarray, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut rows into runs whose ``sizes`` add up to about ``budget``, never inside a row."""
    starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(sizes)[:-1] // budget)
    ).tolist()
    return (slice(*ends) for ends in pairwise([*(starts or [0]), len(sizes)]))


def chunk_slices(count: int) -> list[slice]:
    """Cut positions into runs of ``CHUNK``; there is at least one."""
    return [
        slice(start, start + CHUNK_SIZE)
        for start in range(0, max(count, 1), CHUNK_SIZE)
    ]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def map_slices(texts: pa.Array, convert: Callable[[pa.Array], pa.Array]) -> pa.Array:
    return pa.concat_arrays(
        [convert(texts[part]) for part in slice_by_size(byte_lengths(texts))]
    )


def to_utf8_bytes(texts: pa.Array) -> Lists:
    """The UTF-8 bytes of every text; a null has none."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = binary.buffers()
    offsets = np.frombuffer(ends, np.int64)[binary.offset :][: len(binary) + 1]
    return Lists(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def gather(
    lists: pa.ListArray, codes: np.ndarray | pa.Array, offsets: np.ndarray
) -> Lists:
    """Replace each code by its list, and join the lists of the codes between two offsets."""
    taken = lists.take(codes)
    return Lists(
        taken.values.to_numpy(), taken.offsets.to_numpy()[offsets].astype(np.int64)
    )


def split_words(texts: pa.Array, lower: bool = True) -> EncodedWords:
    """Split at ASCII white space, with A to Z in lower case unless ``lower`` is false."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts) if lower else texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = lists.flatten().dictionary_encode()
    lengths = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return EncodedWords(encoded.indices.to_numpy(), encoded.dictionary, lengths)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, by the finalizer of the SplitMix64 generator."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


# The odd number nearest to 2**64 divided by the golden ratio, a good multiplier for hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(texts: pa.Array, width: int) -> Lists:
    """A 64-bit hash of every run of ``width`` words. A text with fewer words is one shingle."""
    words = split_words(texts)
    starts = lengths_to_offsets(words.lengths + width - 1)
    padded = np.zeros(starts[-1] + width - 1, np.uint64)
    padded[concat_ranges(starts[:-1], words.lengths)] = words.hashes()
    rolled = np.zeros(starts[-1], np.uint64)
    for step in range(width):
        rolled = rolled * GOLDEN_RATIO_64 + padded[step:][: len(rolled)]
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    return Lists(
        mix64(rolled[concat_ranges(starts[:-1], counts)]), lengths_to_offsets(counts)
    )


def encode_varints(numbers: Lists) -> pa.Array:
    """One binary value per list of natural numbers, in LEB128: small numbers take few bytes."""
    parts = [
        _encode_leb128(numbers.values[part])
        for part in chunk_slices(len(numbers.values))
    ]
    packed, sizes = map(np.concatenate, zip(*parts))
    filled = np.diff(numbers.offsets) > 0
    per_list = np.zeros(len(filled), np.int64)
    per_list[filled] = np.add.reduceat(
        sizes, numbers.offsets[:-1][filled], dtype=np.uint32
    )
    return Lists(packed, lengths_to_offsets(per_list)).to_binary()


def decode_varints(packed: pa.Array) -> np.ndarray:
    """All numbers of the given ``pack_numbers`` values, in one array."""
    data = to_utf8_bytes(packed).values
    numbers = np.flatnonzero(data < 128)
    for part in chunk_slices(len(numbers)):
        numbers[part] = _decode_leb128(data, numbers[part])
    return numbers


def _encode_leb128(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    starts = lengths_to_offsets(sizes)
    packed = np.empty(starts[-1], np.uint8)
    at = starts[:-1]
    while len(values):
        goes_on = values > 127
        packed[at] = values.astype(np.uint8) | goes_on.view(np.uint8) << 7
        longer = np.flatnonzero(goes_on)
        values, at = values[longer] >> 7, at[longer] + 1
    return packed, sizes


def _decode_leb128(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    values = data[at].astype(np.int64)
    # Read backwards from each last byte. Before the first number lies the end of the last one.
    longer = np.flatnonzero(data[at - 1] > 127)
    at = at[longer] - 1
    while len(longer):
        values[longer] = values[longer] << 7 | data[at] & 127
        still = np.flatnonzero(data[at - 1] > 127)
        longer, at = longer[still], at[still] - 1
    return values
