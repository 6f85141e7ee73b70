"""Vectorized byte-level BPE encoding and decoding of Arrow batches, using a token ranks file.

The distinct pre-tokenized pieces of a batch are bucketed by length into padded matrices. In each
iteration, every row merges its leftmost lowest-ranked pair, shifts the following tokens left, and
looks up the two new adjacent pairs in a hash table. Fully merged rows are removed from the matrix.
"""

import base64
import heapq
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from starsift.functions.columns import ColumnOrName, column
from starsift.llm.arrays import (
    GOLDEN_RATIO_64,
    Lists,
    gather,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_bytes,
    slice_by_size,
)

# GPT-2 pre-tokenization pattern. Splits text into pieces; tokens never cross piece boundaries.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Each iteration scans the full matrix width, so longer pieces use an equivalent heap-based merge.
MAX_MATRIX_WIDTH = 1024

# Sentinel used both as matrix padding and as the rank of a pair that cannot be merged.
NO_RANK = np.iinfo(np.int32).max

_WHITESPACE_LAST_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}
_WHITESPACE_LAST_BYTE_MASK = np.isin(np.arange(256), list(_WHITESPACE_LAST_BYTES))


class BytePairCodec:
    """BPE column functions backed by a ``.tiktoken`` file of base64 tokens and their ranks.

    The file is read on the driver and broadcast; its size is independent of the input data.
    Encoding and decoding are row-wise, so they preserve duplicates and require no shuffle.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        lines = map(
            bytes.split, filter(None, Path(ranks_path).read_bytes().splitlines())
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._tables = spark.sparkContext.broadcast(tuple(Vocabulary.from_ranks(ranks)))

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as token IDs, without special tokens.

        Null or empty text yields an empty array. Invalid UTF-8 is replaced with U+FFFD.
        """
        tables = self._tables

        @F.arrow_udf(ArrayType(IntegerType()))
        def encode_texts(texts: pa.Array) -> pa.Array:
            return map_slices(texts, Vocabulary(*tables.value).encode)

        return encode_texts(F.make_valid_utf8(column(text)))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token IDs to bytes. Return null for a null array or any null or unknown ID."""
        tables = self._tables

        @F.arrow_udf(BinaryType())
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            slices = slice_by_size(4 * id_lists.value_lengths().fill_null(0).to_numpy())
            return pa.concat_arrays(
                [Vocabulary(*tables.value).decode(id_lists[s]) for s in slices]
            )

        return decode_ids(column(ids))


class Vocabulary(NamedTuple):
    """Tokens indexed by ID, with a linear-probing hash table from ID pairs to merged token IDs."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ids: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        capacity = 4 << len(merges).bit_length()
        keys = np.full(capacity, -1)
        ids = np.full(capacity, NO_RANK, np.int32)
        initial_slots = _hash_to_slots(np.array([*merges], np.int64), capacity).tolist()
        for slot, (key, rank) in zip(initial_slots, merges.items()):
            while keys[slot] >= 0:
                slot = (slot + 1) % capacity
            keys[slot], ids[slot] = key, rank
        by_id = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary()
        )
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(tokens, byte_ids, keys, ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as token IDs, deduplicating words and pieces to process each only once."""
        words, text_offsets = _split_before_spaces(texts)
        words = words.dictionary_encode()
        unique_words = words.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False)
        splits = list(map(regex.compile(SPLIT_PATTERN).findall, unique_words))
        pieces = pa.array(
            list(chain.from_iterable(splits)), pa.binary()
        ).dictionary_encode()
        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, splits), np.int64, len(splits))
        )
        word_ids = gather(
            self._encode_pieces(pieces.dictionary), pieces.indices, word_offsets
        )
        return gather(word_ids.to_arrow(), words.indices, text_offsets).to_arrow()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        tokens = self.tokens.take(pc.if_else(in_range, ids, None))
        offsets = pa.array(
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            pa.int32(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token IDs of each piece, using a buffer with one slot per input byte.

        Pieces that are already in the vocabulary skip merging.
        """
        data = to_utf8_bytes(pieces)
        starts = data.offsets[:-1]
        lengths = np.diff(data.offsets)
        exact_ids = pc.index_in(pieces, self.tokens).fill_null(NO_RANK).to_numpy()
        ids = np.full(len(data.values), NO_RANK, np.int32)
        ids[starts] = exact_ids
        widths = 1 << np.frexp(lengths - 1)[1].astype(np.int64)
        for width in np.unique(widths[exact_ids == NO_RANK]):
            bucket = (widths == width) & (exact_ids == NO_RANK)
            positions = concat_ranges(starts[bucket], lengths[bucket])
            # The extra column is always padding and acts as a sentinel for both ends of a row.
            mask = np.arange(width + 1) < lengths[bucket, None]
            matrix = np.full(mask.shape, NO_RANK, np.int32)
            matrix[mask] = self.byte_ids[data.values[positions]]
            if width <= MAX_MATRIX_WIDTH:
                ids[positions] = self._merge_matrix(matrix)[mask]
            else:
                ids[positions] = np.array(
                    [self._merge_long_row(row) for row in matrix]
                )[mask]
        return Lists(ids, data.offsets).where(ids != NO_RANK).to_arrow()

    def _merge_matrix(self, ids: np.ndarray) -> np.ndarray:
        result, ranks = np.full_like(ids, NO_RANK), np.full_like(ids, NO_RANK)
        has_next = ids[:, 1:] != NO_RANK
        ranks[:, :-1][has_next] = self._pair_ranks(
            ids[:, :-1][has_next], ids[:, 1:][has_next]
        )
        source_rows = np.arange(len(ids))
        while len(ids):
            cols = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(ids)), cols]
            done, active = np.flatnonzero(merged == NO_RANK), np.flatnonzero(
                merged != NO_RANK
            )
            result[source_rows[done], : ids.shape[1]] = ids[done]
            ids, ranks, source_rows, cols, merged = (
                values.take(active, axis=0)
                for values in (ids, ranks, source_rows, cols, merged)
            )
            shift_mask = np.arange(ids.shape[1] - 1) > cols[:, None]
            ids, ranks = (
                np.where(shift_mask, old[:, 1:], old[:, :-1]) for old in (ids, ranks)
            )
            rows = np.arange(len(ids))
            ids[rows, cols] = merged
            ranks[rows, cols] = self._pair_ranks(merged, ids[rows, cols + 1])
            ranks[rows, cols - 1] = self._pair_ranks(ids[rows, cols - 1], merged)
        return result

    def _merge_long_row(self, row: np.ndarray) -> np.ndarray:
        """Merge one row in the same order as ``_merge_matrix``, using a heap and a linked list.

        A row may have millions of bytes, so the list is array-backed and each heap entry is packed
        into a single integer.
        """
        positions = np.arange(len(row))
        initial_ranks = np.append(
            self._pair_ranks(row[:-1], row[1:]), np.int64(NO_RANK)
        )
        heap = np.sort(
            (initial_ranks * len(row) + positions)[initial_ranks != NO_RANK]
        ).tolist()
        arrays = (row, initial_ranks, positions - 1, positions + 1)
        ids, ranks, prev_pos, next_pos = (
            memoryview(values.astype(np.int32)) for values in arrays
        )
        rank_cache = {}
        while heap:
            rank, pos = divmod(heapq.heappop(heap), len(ids))
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos], ranks[removed_pos] = rank, NO_RANK, NO_RANK
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                pair = ids[left], ids[right]
                if pair not in rank_cache:
                    rank_cache[pair] = self._pair_ranks(*np.array(pair)[:, None]).item()
                ranks[left] = rank_cache[pair]
                if ranks[left] != NO_RANK:
                    heapq.heappush(heap, ranks[left] * len(ids) + left)
        return np.asarray(ids)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = _hash_to_slots(keys, len(self.pair_keys))
        probing = np.arange(len(keys))
        while len(probing):
            slot_keys = self.pair_keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys >= 0)]
            slots[probing] = (slots[probing] + 1) % len(self.pair_keys)
        return self.pair_ids[slots]


def _hash_to_slots(keys: np.ndarray, capacity: int) -> np.ndarray:
    return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> 65 - capacity.bit_length()).view(
        np.int64
    )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space whose preceding byte cannot end a whitespace character.

    These splits are safe because ``SPLIT_PATTERN`` always starts a new piece there.
    """
    data = to_utf8_bytes(texts)
    is_boundary = np.zeros(len(data.values) + 1, bool)
    spaces = np.flatnonzero(data.values == ord(" "))
    is_boundary[spaces] = ~_WHITESPACE_LAST_BYTE_MASK[data.values[spaces - 1]]
    is_boundary[data.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Lists(data.values, boundaries).to_binary(), np.searchsorted(
        boundaries, data.offsets
    )
