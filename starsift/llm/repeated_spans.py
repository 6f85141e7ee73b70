"""Substring deduplication using a sliding window of sentences.

The three-sentence rule follows Raffel et al., "Exploring the Limits of Transfer Learning with a
Unified Text-to-Text Transformer" (2020). Where sentence boundaries are too sparse, spans are
selected as in Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import (
    GOLDEN_RATIO_64,
    Lists,
    byte_lengths,
    chunk_slices,
    distinct_rows,
    mix64,
    lengths_to_offsets,
    to_utf8_bytes,
    slice_by_size,
    split_words,
    is_run_start,
)
from starsift.llm.rows import document_key, stored, unwrap_columns, wrap_columns
from starsift.operators.joins import join_skewed
from starsift.workspace import brief_folder

# A sentence ends at closing punctuation plus trailing whitespace, or at a line break.
SENTENCE_END_PATTERN = r"""[.!?](?:["')\]]|”|’|»)*[\t-\r ]+|(?:\n|。|！|？)[\t-\r ]*"""

# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


class SpanRule(NamedTuple):
    """Defines a span as at least ``sentences`` consecutive sentences and ``min_words`` words.

    The word minimum preserves short phrases that recur by chance. A run of sentences with
    ``long_words`` words is a span regardless of sentence count. Any window of ``passage_words``
    words that contains no such span gets a ``long_words`` span that ignores sentence boundaries.
    A duplicate passage of that length is therefore always detected, regardless of alignment or
    punctuation.
    """

    sentences: int = 3
    min_words: int = 25
    long_words: int = 40
    passage_words: int = 50


def remove_repeated_spans(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove duplicate spans from ``text``, keeping the first occurrence in the corpus.

    Adds ``n_removed_words`` and ``n_removed_sentences``, which includes partly removed sentences.
    Occurrences are ordered by ``doc_id`` (nulls first), then by text hash to break ties, then by
    position in the text. Spans are compared by a 64-bit hash of their words, ignoring ASCII case
    and whitespace differences.

    No rows are dropped. Remaining text is preserved byte for byte, null text stays null, and a
    fully duplicated text becomes empty. Rows with the same id and text count as one document
    rather than as duplicates. The two count columns overwrite existing columns of the same name;
    all other columns are preserved.
    """
    if min(rule) < 1 or rule.passage_words < rule.long_words:
        raise ValueError(
            "A span needs a sentence and a word, and a long one must fit in a passage"
        )
    wrapped = wrap_columns(
        documents, document=document_key(), text=F.make_valid_utf8("text")
    )
    with brief_folder(documents.sparkSession) as temp_dir:
        spans = stored(
            _hash_spans(wrapped.select("document", "text"), rule), f"{temp_dir}/spans"
        )
        removal_ranges = stored(_find_removal_ranges(spans, temp_dir))

    @F.arrow_udf("text string, sentences long, words long")
    def remove_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        slices = slice_by_size(byte_lengths(texts))
        return pa.concat_arrays(
            [_remove_word_ranges(texts[part], ranges[part]) for part in slices]
        )

    joined = wrapped.join(removal_ranges, "document", "left")
    has_removals = F.col("cuts").isNotNull()
    cleaned = joined.withColumn(
        "left", remove_ranges(F.when(has_removals, F.col("text")), "cuts")
    )
    return unwrap_columns(
        cleaned,
        text=F.when(has_removals, F.col("left.text")).otherwise(F.col("row.text")),
        n_removed_sentences=F.col("left.sentences"),
        n_removed_words=F.col("left.words"),
    )


def split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into a flat array of sentences, and return it with per-text offsets."""
    data = texts.cast(pa.binary()).fill_null(b"")
    delimited = pc.replace_substring_regex(
        data, SENTENCE_END_PATTERN.encode(), rb"\0" + _SEPARATOR
    )
    sentences = pc.split_pattern(delimited, _SEPARATOR)
    return sentences.flatten().view(pa.string()), sentences.offsets.to_numpy().astype(
        np.int64
    )


def _find_removal_ranges(spans: DataFrame, temp_dir: str) -> DataFrame:
    """Return the word ranges to remove from each ``document`` that has duplicate spans.

    Most spans are unique, so the hashes alone are counted first and only duplicates are ordered.
    Map-side aggregation reduces each span to one row per task, and hot keys are split when joining
    back to handle skew.
    """
    hashed = spans.where("hash IS NOT NULL")
    intra_doc = spans.where("hash IS NULL")
    duplicate_hashes = hashed.groupBy("hash").count().where("count > 1").select("hash")
    duplicate_hashes = stored(duplicate_hashes, f"{temp_dir}/recurring")
    duplicates = stored(
        hashed.join(duplicate_hashes, "hash", "left_semi"), f"{temp_dir}/repeats"
    )

    position = F.struct("document", "first")
    earliest = duplicates.groupBy("hash").agg(F.min(position).alias("earliest"))
    cross_doc = join_skewed(duplicates, earliest, "hash").where(
        position != F.col("earliest")
    )
    by_document = cross_doc.drop("earliest").unionByName(intra_doc).groupBy("document")
    return by_document.agg(F.collect_set(F.struct("first", "end")).alias("cuts"))


def _hash_spans(texts: DataFrame, rule: SpanRule) -> DataFrame:
    """Return one row per span with its ``document``, word range [``first``, ``end``) and ``hash``.

    Duplicates within a document are resolved locally and emitted as merged ranges with a null hash.
    """
    schema = texts.select("document").schema.add("first", "long").add("end", "long")
    names = schema.add("hash", "long").names

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_by_size(byte_lengths(batch["text"])):
                for rows, *columns in _extract_spans(batch["text"][part], rule):
                    yield pa.record_batch(
                        [batch["document"][part].take(rows), *columns], names
                    )

    return texts.mapInArrow(hash_batches, schema)


def _extract_spans(texts: pa.Array, rule: SpanRule) -> Iterator[tuple]:
    """Yield span columns for first occurrences in each text, then for duplicates within it."""
    sentences, text_starts = split_sentences(texts)
    words = split_words(sentences)
    word_hashes = words.hashes()
    sentence_offsets = lengths_to_offsets(words.lengths)
    text_offsets = sentence_offsets[text_starts]

    def to_text_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        rows = np.searchsorted(text_offsets, starts, "right") - 1
        return rows, starts - text_offsets[rows], ends - text_offsets[rows]

    sentence_spans = _find_sentence_spans(
        sentence_offsets[is_run_start(sentence_offsets)], text_offsets, rule
    )
    spans = np.hstack(
        [
            sentence_spans,
            _find_winnowed_spans(word_hashes, sentence_spans, text_offsets, rule),
        ]
    )
    (starts, ends), _ = distinct_rows(spans)
    hashes = _hash_ranges(word_hashes, starts, ends).view(np.int64)
    is_first = np.zeros(len(hashes), bool)
    is_first[
        np.unique(hashes ^ to_text_ranges(starts, ends)[0], return_index=True)[1]
    ] = True
    yield *to_text_ranges(starts[is_first], ends[is_first]), hashes[is_first]

    # A duplicate within a text never covers its first word, so ranges cannot merge across texts.
    is_duplicate = _coverage_mask(starts[~is_first], ends[~is_first], len(word_hashes))
    bounds = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
    yield *to_text_ranges(bounds[::2], bounds[1::2]), pa.nulls(
        len(bounds) // 2, pa.int64()
    )


def _find_sentence_spans(
    bounds: np.ndarray, text_offsets: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Return the word ranges of the shortest spans that start and that end at each sentence.

    Searching in both directions ensures that the spans inside a duplicate passage cover all its
    sentences. ``bounds`` and ``text_offsets`` hold the starting word offsets of sentences and texts
    respectively; both end with the total word count.
    """
    text_starts = np.searchsorted(bounds, text_offsets)
    indices = np.arange(len(bounds) - 1)
    rows = np.repeat(np.arange(len(text_offsets) - 1), np.diff(text_starts))
    thresholds = (rule.min_words, rule.long_words)
    min_idx, long_idx = (
        np.searchsorted(bounds, bounds[:-1] + count) for count in thresholds
    )
    ends = np.minimum(np.maximum(indices + rule.sentences, min_idx), long_idx)
    min_idx, long_idx = (
        np.searchsorted(bounds, bounds[1:] - count, "right") - 1 for count in thresholds
    )
    starts = np.maximum(np.minimum(indices + 1 - rule.sentences, min_idx), long_idx)
    valid_end = ends <= text_starts[rows + 1]
    valid_start = starts >= text_starts[rows]
    return bounds[
        np.hstack(
            [
                [indices[valid_end], ends[valid_end]],
                [starts[valid_start], indices[valid_start] + 1],
            ]
        )
    ]


def _find_winnowed_spans(
    word_hashes: np.ndarray,
    sentence_spans: np.ndarray,
    text_offsets: np.ndarray,
    rule: SpanRule,
) -> np.ndarray:
    """Select a span starting at the minimum-hash word of each passage with no sentence span.

    Sentence spans that touch the passage boundary are ignored, because a duplicate of the passage
    may start or end mid-sentence. This ensures that every occurrence selects the same span.
    """
    starts, ends = sentence_spans
    next_end = np.append(
        np.repeat(text_offsets[1:], np.diff(text_offsets)), len(word_hashes)
    )
    np.minimum.at(next_end, starts[starts > 0] - 1, ends[starts > 0])
    distance_to_end = np.minimum.accumulate(next_end[::-1])[::-1] - np.arange(
        len(next_end)
    )
    candidates = np.flatnonzero(distance_to_end >= rule.passage_words)
    window_offsets = np.arange(rule.passage_words - rule.long_words + 1)
    for part in chunk_slices(len(candidates)):
        candidates[part] += word_hashes[candidates[part, None] + window_offsets].argmin(
            axis=1
        )
    selected_starts = candidates[is_run_start(candidates)]
    return np.stack([selected_starts, selected_starts + rule.long_words])


def _hash_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each range of values using prefix sums."""
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
    powers, inverse_powers = (
        np.cumprod(np.full(len(values), base)) for base in (GOLDEN_RATIO_64, inverse)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(values * powers))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    n_starts, n_ends = (
        np.bincount(bounds, minlength=size + 1) for bounds in (starts, ends)
    )
    return np.cumsum(n_starts - n_ends)[:-1] > 0


def _word_start_offsets(sentences: Lists) -> np.ndarray:
    """Return the starting byte offset of each word, as tokenized by ``split_words``."""
    data = sentences.values
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    follows_boundary = np.append(True, is_space)
    follows_boundary[sentences.offsets] = True
    return np.flatnonzero(follows_boundary[:-1] & ~is_space)


def _remove_word_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Remove the given word ranges from each text, and count the affected sentences and words.

    Texts with no ranges to remove must be passed as null.
    """
    sentences, text_starts = split_sentences(texts)
    data = to_utf8_bytes(sentences)
    word_starts = _word_start_offsets(data)
    sentence_offsets = np.searchsorted(word_starts, data.offsets)
    text_byte_offsets = data.offsets[text_starts]
    text_offsets = sentence_offsets[text_starts]
    base_offsets = np.repeat(
        text_offsets[:-1], ranges.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        base_offsets + bounds.to_numpy() for bounds in ranges.flatten().flatten()
    )
    is_removed = _coverage_mask(starts, ends, len(word_starts))
    n_removed = np.diff(lengths_to_offsets(is_removed)[sentence_offsets])
    counts = [
        np.diff(lengths_to_offsets(per_sentence)[text_starts])
        for per_sentence in (n_removed > 0, n_removed)
    ]

    # Each word includes its trailing whitespace; a text's first word also includes any leading.
    has_words = np.diff(text_offsets) > 0
    word_starts[text_offsets[:-1][has_words]] = text_byte_offsets[:-1][has_words]
    sizes = np.diff(word_starts, append=len(data.values))
    remaining = Lists(
        data.values[np.repeat(~is_removed, sizes)],
        lengths_to_offsets(sizes * ~is_removed)[text_offsets],
    )
    columns = [remaining.to_binary().view(pa.string()), *counts]
    return pa.StructArray.from_arrays(columns, ["text", "sentences", "words"])
