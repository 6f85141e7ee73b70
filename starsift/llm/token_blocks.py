"""Encode a corpus as blocks of word ids, keeping the vocabulary in a distributed table.

A block is one row holding a few megabytes of whole documents. Blocks are dictionary-encoded, so
even the most frequent word is shuffled only once per block. Words are shuffled as one row per
block and hash range.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import (
    Lists,
    byte_lengths,
    hash_strings,
    lengths_to_offsets,
    encode_varints,
    to_utf8_bytes,
    slice_by_size,
    split_words,
    is_run_start,
    decode_varints,
)
from starsift.llm.rows import rank_within_group, get_shuffle_partitions

BLOCK_BYTES = 6 * 1024**2

# Approximate maximum number of entries per word hash range, so that each range fits in one task.
RANGE_ENTRIES = 1_000_000

# Words are bucketed by the natural logarithm of their count, with this many classes per unit.
CLASS_STEPS = 100


class CountClasses(NamedTuple):
    """Word counts approximated to within 1%: ids starting at ``starts[i]`` have ``counts[i]``.

    Ids start at 1 in descending order of count, and 0 is reserved for out-of-vocabulary words.
    Counts up to 2**63 produce fewer than 4,400 classes, so this table is bounded regardless of
    vocabulary size.
    """

    starts: np.ndarray
    counts: np.ndarray
    tokens: int
    words: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "CountClasses":
        _, n_words, n_tokens = _count_class_sizes(vocabulary)
        starts = np.append(0, lengths_to_offsets(n_words)[:-1] + 1)
        return cls(
            starts,
            np.append(0, n_tokens / n_words),
            int(n_tokens.sum()),
            int(n_words.sum()),
        )

    def count_of(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.starts, ids, "right") - 1]

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities with add-0.5 smoothing, including the unknown word."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.words + 1))


class TokenBlock(NamedTuple):
    """Dictionary-encoded tokens, decoded as ``ids[codes]``. Document ``i`` has ``lengths[i]``."""

    codes: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray


def map_blocks(
    blocks: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each block as a single-row batch. It may return columns of any length."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield pa.record_batch(func(batch.slice(row, 1)))

    return blocks.mapInArrow(map_batches, schema)


def to_list_cell(values: np.ndarray | pa.Array) -> Lists:
    return Lists(values, np.array([0, len(values)]))


def cell(block: pa.RecordBatch, name: str) -> np.ndarray:
    return block[name].flatten().to_numpy()


def build_word_blocks(documents: DataFrame, learn: Column) -> DataFrame:
    """Tokenize texts into blocks of ASCII-lowercased words, with an end token after each text.

    ``words`` holds the sorted 64-bit hashes of a block's distinct tokens, ``counts`` their
    frequencies in the training documents selected by ``learn``, and ``codes`` each token's index
    into ``words``. The ``block`` ids are stable only once the result is materialized.
    """
    label = F.struct("doc_id", F.coalesce(learn, F.lit(False)).alias("learned"))
    texts = documents.select(label.alias("label"), "text")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_by_size(byte_lengths(batch[1]), BLOCK_BYTES):
                yield _build_word_block(batch[0][part], batch[1][part])

    fields = (
        "lengths array<long>, entries long, words binary, counts binary, codes binary"
    )
    blocks = texts.mapInArrow(
        tokenize_batches, f"labels array<{dict(texts.dtypes)['label']}>, {fields}"
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def count_words(blocks: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` in the training documents of materialized blocks."""

    def sum_counts(word_lists: pa.Table) -> pa.Table:
        words, indices = np.unique(
            _decode_hashes(word_lists["words"].combine_chunks()), return_inverse=True
        )
        counts = np.bincount(
            indices, decode_varints(word_lists["counts"].combine_chunks())
        )
        return pa.table(
            {"word": words[counts > 0], "count": counts[counts > 0].astype(np.int64)}
        )

    word_lists = _split_words_by_range(blocks, _hash_range_shift(blocks))
    return word_lists.groupBy("range").applyInArrow(sum_counts, "word long, count long")


def assign_word_ids(counts: DataFrame) -> DataFrame:
    """Add an ``id`` column to materialized word counts, as described in ``CountClasses``."""
    class_ids, n_words, _ = _count_class_sizes(counts)
    classes = pa.table(
        {"class": class_ids, "start": lengths_to_offsets(n_words)[:-1] + 1}
    )
    ranked = rank_within_group(
        counts.withColumn("class", _count_class()), "class", ["word"]
    )
    joined = ranked.join(
        F.broadcast(counts.sparkSession.createDataFrame(classes)), "class"
    )
    return joined.selectExpr("word", "count", "start + rank AS id")


def build_id_blocks(
    blocks: DataFrame, vocabulary: DataFrame, classes: CountClasses
) -> DataFrame:
    """Encode blocks for ``read_tokens``, adding per-document ``n_known`` and ``base_score``."""

    def look_up_words(word_lists: pa.Table, vocab: pa.Table) -> pa.Table:
        words = word_lists["words"].combine_chunks()
        indices = pc.index_in(_decode_hashes(words), vocab["word"])
        offsets = to_utf8_bytes(words).offsets // 8
        matches = {
            name: encode_varints(
                Lists(vocab[name].take(indices).fill_null(0).to_numpy(), offsets)
            )
            for name in ("id", "count")
        }
        return pa.table(
            {"block": word_lists["block"], "range": word_lists["range"], **matches}
        )

    def encode_block(block: pa.RecordBatch) -> dict:
        codes = to_utf8_bytes(block["codes"]).values.view(np.int32)
        range_ids, *lookup_cols = block["known"].flatten().flatten()
        ids, counts = (
            decode_varints(col.take(pc.sort_indices(range_ids))) for col in lookup_cols
        )
        per_word = {
            "n_known": np.sign(counts),
            "base_score": np.log10(classes.unigram(counts)),
        }
        starts = lengths_to_offsets(cell(block, "lengths"))[:-1]
        per_document = {
            name: np.add.reduceat(values.take(codes), starts)
            for name, values in per_word.items()
        }
        ids, indices = np.unique(ids, return_inverse=True)
        return {
            **{name: block[name] for name in ("block", "labels", "lengths")},
            **{
                name: to_list_cell(values).to_arrow()
                for name, values in per_document.items()
            },
            "id_gaps": encode_varints(to_list_cell(np.diff(ids, prepend=0))),
            "codes": encode_varints(to_list_cell(indices.astype(np.int32).take(codes))),
        }

    shift = _hash_range_shift(blocks, classes.words)
    words_by_range = (
        _split_words_by_range(blocks, shift).drop("counts").groupBy("range")
    )
    vocab_by_range = vocabulary.withColumn(
        "range", F.shiftright("word", shift)
    ).groupBy("range")
    lookup_schema = "block long, range long, id binary, count binary"
    by_block = (
        words_by_range.cogroup(vocab_by_range)
        .applyInArrow(look_up_words, lookup_schema)
        .groupBy("block")
    )
    lookups = by_block.agg(
        F.collect_list(F.struct("range", "id", "count")).alias("known")
    )

    base_fields = (
        f"block long, labels {dict(blocks.dtypes)['labels']}, lengths array<long>"
    )
    schema = f"{base_fields}, n_known array<long>, base_score array<double>, id_gaps binary, codes binary"
    return map_blocks(
        blocks.drop("words", "counts").join(lookups, "block"), encode_block, schema
    )


def read_tokens(block: pa.RecordBatch) -> TokenBlock:
    ids = np.cumsum(decode_varints(block["id_gaps"]))
    return TokenBlock(
        decode_varints(block["codes"]).astype(np.int32), ids, cell(block, "lengths")
    )


def read_training_tokens(block: pa.RecordBatch) -> TokenBlock:
    codes, ids, lengths = read_tokens(block)
    is_train = block["labels"].flatten().field("learned").to_numpy(zero_copy_only=False)
    return TokenBlock(codes[np.repeat(is_train, lengths)], ids, lengths[is_train])


def _build_word_block(labels: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    words = split_words(texts)
    # The end token is the empty string, which never occurs as a word.
    hashes = np.append(hash_strings(words.names), hash_strings(pa.array([""]))).view(
        np.int64
    )
    hashes, indices = np.unique(hashes, return_inverse=True)
    codes = indices.astype(np.int32).take(words.codes)
    codes = np.insert(codes, lengths_to_offsets(words.lengths)[1:], indices[-1])
    is_train = np.repeat(
        labels.field("learned").to_numpy(zero_copy_only=False), words.lengths + 1
    )
    return pa.record_batch(
        {
            "labels": to_list_cell(labels).to_arrow(),
            "lengths": to_list_cell(words.lengths + 1).to_arrow(),
            "entries": [len(hashes)],
            "words": to_list_cell(hashes).to_binary(),
            "counts": encode_varints(
                to_list_cell(np.bincount(codes[is_train], minlength=len(hashes)))
            ),
            "codes": to_list_cell(codes).to_binary(),
        }
    )


def _decode_hashes(words: pa.Array) -> np.ndarray:
    return to_utf8_bytes(words).values.view(np.int64)


def _hash_range_shift(blocks: DataFrame, extra_entries: int = 0) -> int:
    """Return the number of bits to right-shift a hash by to get its range id."""
    entries = (blocks.agg(F.sum("entries")).first()[0] or 0) + extra_entries
    return (
        64
        - max(
            entries // RANGE_ENTRIES, get_shuffle_partitions(blocks.sparkSession)
        ).bit_length()
    )


def _split_words_by_range(blocks: DataFrame, shift: int) -> DataFrame:
    """Split each block's ``words`` and ``counts`` into one row per hash ``range``."""

    def split_block(block: pa.RecordBatch) -> dict:
        words = _decode_hashes(block["words"])
        starts = np.flatnonzero(is_run_start(words >> shift))
        offsets = np.append(starts, len(words))
        return {
            "block": np.full(len(starts), block["block"][0].as_py()),
            "range": words[starts] >> shift,
            "words": Lists(words, offsets).to_binary(),
            "counts": encode_varints(Lists(decode_varints(block["counts"]), offsets)),
        }

    block_words = blocks.select("block", "words", "counts")
    return map_blocks(
        block_words, split_block, "block long, range long, words binary, counts binary"
    )


def _count_class() -> Column:
    return F.floor(F.ln("count") * CLASS_STEPS)


def _count_class_sizes(counts: DataFrame) -> np.ndarray:
    """Return the id, distinct word count and token count of each count class, highest id first."""
    classes = counts.groupBy(_count_class()).agg(F.count("*"), F.sum("count"))
    return np.array(sorted(classes.collect(), reverse=True), np.int64).reshape(-1, 3).T
