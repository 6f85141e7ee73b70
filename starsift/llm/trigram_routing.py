"""Hash-partition trigrams across the shards of a language model.

Trigrams with the same two-word prefix go to the same shard, so smoothing can be done locally.
The exception is a *hot* pair, a prefix too frequent for one shard. Its trigrams are salted across
several shards, and its totals are precomputed and shared with all of them.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import (
    GOLDEN_RATIO_64,
    Lists,
    chunk_slices,
    count_distinct_rows,
    mix64,
    encode_varints,
    is_run_start,
)
from starsift.llm.token_blocks import (
    CountClasses,
    TokenBlock,
    map_blocks,
    read_training_tokens,
)

TRIGRAM_COLUMNS = ("first", "second", "third")

# Cap the number of salted pairs to bound the table sent to every task. Each block contributes its
# frequent pairs as candidates. The selection affects load balancing only, never scores.
HOT_PAIRS = 10_000
HOT_PAIR_CANDIDATE_SHARE = 1e-4


class RoutedTrigrams(NamedTuple):
    """A block's distinct trigrams, and the ``order`` that sorts them by shard."""

    trigrams: list[np.ndarray]
    order: np.ndarray
    shards: np.ndarray
    offsets: np.ndarray

    def per_shard(self, values: np.ndarray) -> pa.Array:
        return encode_varints(Lists(values.take(self.order), self.offsets))

    def messages(self) -> dict:
        return {
            "shard": self.shards,
            **dict(zip(TRIGRAM_COLUMNS, map(self.per_shard, self.trigrams))),
        }


class TrigramRouter(NamedTuple):
    """Assigns trigrams to shards.

    ``hot`` holds each hot pair's word ids, ``count``, ``successors`` and number of salt buckets
    (``parts``).
    """

    shards: int
    hot: pa.Table

    def route(self, tokens: TokenBlock, codes: list[np.ndarray]) -> RoutedTrigrams:
        """Group trigrams by shard. ``codes`` are the sorted distinct rows of ``trigram_codes``."""
        ids = tokens.ids.astype(np.min_scalar_type(tokens.ids[-1]))
        trigrams = [ids.take(word_codes) for word_codes in codes]
        shard_ids = np.empty(len(trigrams[0]), np.min_scalar_type(self.shards))
        for row_slice in chunk_slices(len(shard_ids)):
            shard_ids[row_slice] = self._homes(
                *[word_ids[row_slice] for word_ids in trigrams]
            )
        order = np.argsort(shard_ids, kind="stable")
        starts = np.flatnonzero(is_run_start(shard_ids[order]))
        target_shards = shard_ids[order[starts]].astype(np.int64)
        return RoutedTrigrams(
            trigrams, order, target_shards, np.append(starts, len(order))
        )

    def find_hot(
        self, first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, pa.Table]:
        """Return the indices of the input pairs that are hot, and their matching rows in ``hot``."""
        return _lookup_pairs(first, second, self.hot)

    def _homes(
        self, first: np.ndarray, second: np.ndarray, third: np.ndarray
    ) -> np.ndarray:
        keys = _hash_pairs(first, second)
        hot_indices, hot_rows = self.find_hot(first, second)
        keys[hot_indices] += third[hot_indices] % hot_rows["parts"].to_numpy().astype(
            np.uint64
        )
        return (mix64(keys) >> 32) * self.shards >> 32


def hot_pairs(
    corpus: DataFrame, count_classes: CountClasses, tokens_per_shard: int
) -> DataFrame:
    """Build the ``hot`` table for a ``TrigramRouter`` from stored token id blocks."""

    def find_candidate_pairs(block: pa.RecordBatch) -> dict:
        tokens = read_training_tokens(block)
        is_frequent = (count_classes.count_of(tokens.ids) > tokens_per_shard).take(
            tokens.codes
        )
        indices = np.flatnonzero(is_frequent & np.roll(is_frequent, 1))
        pair_counts = _count_ngrams(
            tokens, [tokens.codes[indices - 1], tokens.codes[indices]]
        )
        is_candidate = pair_counts["count"] > HOT_PAIR_CANDIDATE_SHARE * len(
            tokens.codes
        )
        return {name: values[is_candidate] for name, values in pair_counts.items()}

    candidates = map_blocks(
        corpus, find_candidate_pairs, "first long, second long, count long"
    )
    totals = candidates.groupBy("first", "second").agg(F.sum("count").alias("count"))
    frequent_pairs = totals.where(F.col("count") > tokens_per_shard)
    top_pairs = (
        frequent_pairs.orderBy(F.desc("count"), "first", "second")
        .limit(HOT_PAIRS)
        .toArrow()
    )

    def count_hot_trigrams(block: pa.RecordBatch) -> dict:
        tokens = read_training_tokens(block)
        codes = trigram_codes(tokens)
        hot_indices, _ = _lookup_pairs(
            tokens.ids[codes[0]], tokens.ids[codes[1]], top_pairs
        )
        return _count_ngrams(tokens, [word_codes[hot_indices] for word_codes in codes])

    schema = "first long, second long, third long, count long"
    trigrams = map_blocks(
        corpus.where(F.lit(len(top_pairs) > 0)), count_hot_trigrams, schema
    )
    return trigrams.groupBy("first", "second").agg(
        F.sum("count").alias("count"),
        F.count_distinct("third").alias("successors"),
        F.ceil(F.sum("count") / tokens_per_shard).alias("parts"),
    )


def trigram_codes(tokens: TokenBlock) -> list[np.ndarray]:
    """Return the trigram centered on each token, padding both ends of a text with the EOS token."""
    next_codes = np.roll(tokens.codes, -1)
    end_indices = np.cumsum(tokens.lengths) - 1
    next_codes[end_indices] = tokens.codes[end_indices]
    return [np.roll(tokens.codes, 1), tokens.codes, next_codes]


def _count_ngrams(tokens: TokenBlock, codes: list[np.ndarray]) -> dict:
    distinct_ngrams, counts = count_distinct_rows(codes)
    ids = {
        name: tokens.ids[word_codes]
        for name, word_codes in zip(TRIGRAM_COLUMNS, distinct_ngrams)
    }
    return ids | {"count": counts}


def _hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.uint64) * GOLDEN_RATIO_64 + second.astype(np.uint64)


def _lookup_pairs(
    first: np.ndarray, second: np.ndarray, pairs: pa.Table
) -> tuple[np.ndarray, pa.Table]:
    # Frequent words have low ids, so a range check prunes most pairs before the hash lookup.
    first_ids, second_ids = (pairs[name].to_numpy() for name in TRIGRAM_COLUMNS[:2])
    indices = np.flatnonzero(
        (first <= first_ids.max(initial=-1)) & (second <= second_ids.max(initial=-1))
    )
    matches = pc.index_in(
        _hash_pairs(first[indices], second[indices]),
        pa.array(_hash_pairs(first_ids, second_ids)),
    )
    return indices[matches.is_valid().to_numpy(zero_copy_only=False)], pairs.take(
        matches.drop_null()
    )
