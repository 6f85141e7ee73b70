"""Tokenization and negation-aware feature extraction for review text.

Tokenization is the dominant cost of the sentiment jobs. It is vectorized over Arrow batches, which
is several times faster than applying the same rules with Spark's regex functions.
"""

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructType

# Punctuation ends a clause and resets negation; each negator toggles negation.
PUNCTUATION = ".,!?;:"
NEGATORS = ("not", "no")
NEGATED_PREFIX = "not_"

_STRING_ARRAY_TYPE = ArrayType(StringType())

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Terms(NamedTuple):
    """Dictionary-encoded terms for a batch of ``size`` texts.

    Term ``i`` is ``names[codes[i]]`` and belongs to text ``rows[i]``.
    """

    rows: np.ndarray
    codes: np.ndarray
    names: pa.Array
    size: int

    def among(self, values) -> np.ndarray:
        return pc.is_in(self.names, pa.array(values)).to_numpy(zero_copy_only=False)[
            self.codes
        ]

    def where(self, keep: np.ndarray) -> "Terms":
        return self._replace(rows=self.rows[keep], codes=self.codes[keep])

    def tally(self) -> tuple["Terms", np.ndarray]:
        """Return the distinct terms of each text and their term frequencies."""
        packed_keys, counts = np.unique(
            self.rows << 32 | self.codes, return_counts=True
        )
        return (
            self._replace(rows=packed_keys >> 32, codes=packed_keys & 0xFFFFFFFF),
            counts,
        )

    def offsets(self) -> np.ndarray:
        return np.searchsorted(self.rows, np.arange(self.size + 1)).astype(np.int32)

    def lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets(), self.names.take(self.codes))


def _split_tokens(segments: pa.Array) -> Terms:
    """Split text segments into lowercase alphanumeric tokens and single punctuation marks."""
    # Arrow lowercases characters one-to-one, which is incorrect only for U+0130 and U+03A3.
    needs_special_casing = pc.match_substring_regex(segments, "[İΣ]")
    if needs_special_casing.true_count:
        lowercased = [
            segment.lower()
            for segment in segments.filter(needs_special_casing).to_pylist()
        ]
        segments = pc.replace_with_mask(
            segments, needs_special_casing, pa.array(lowercased)
        )
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(segments), rf"[^\p{{L}}\p{{N}}{PUNCTUATION}]+", " "
    )
    token_lists = pc.ascii_split_whitespace(
        pc.replace_substring_regex(normalized, f"[{PUNCTUATION}]", r" \0 ")
    )
    encoded = token_lists.flatten().dictionary_encode()
    rows = pc.list_parent_indices(token_lists).to_numpy()
    tokens = Terms(rows, encoded.indices.to_numpy(), encoded.dictionary, len(segments))
    return tokens.where(~tokens.among([""]))


def _tokenize(
    texts: pa.Array, keep: Callable[[Terms], np.ndarray] | None = None
) -> Terms:
    """Tokenize texts, optionally filtering the tokens with the ``keep`` predicate.

    Whitespace-delimited segments often repeat, so each distinct segment is tokenized only once.
    """
    segments = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = segments.flatten().dictionary_encode()
    segment_tokens = _split_tokens(encoded.dictionary.cast(pa.string()))
    segment_tokens = (
        segment_tokens.where(keep(segment_tokens)) if keep else segment_tokens
    )
    codes = pa.ListArray.from_arrays(
        segment_tokens.offsets(), segment_tokens.codes
    ).take(encoded.indices)
    tokens_per_text = np.diff(codes.offsets.to_numpy()[segments.offsets.to_numpy()])
    rows = np.repeat(np.arange(len(texts)), tokens_per_text)
    return Terms(rows, codes.values.to_numpy(), segment_tokens.names, len(texts))


def _extract_features(tokens: Terms) -> Terms:
    """Extract distinct features, negating words after an odd number of negators in their clause."""
    is_negator = tokens.among(NEGATORS)
    is_punctuation = tokens.among(list(PUNCTUATION))
    negator_cumsum = np.cumsum(is_negator, dtype=np.int32)
    is_clause_start = is_punctuation | (np.diff(tokens.rows, prepend=-1) != 0)
    negators_before_clause = np.maximum.accumulate(
        (negator_cumsum - is_negator) * is_clause_start
    )
    is_negated = (negator_cumsum - negators_before_clause) & 1
    negated_names = pc.binary_join_element_wise(NEGATED_PREFIX, tokens.names, "")
    tagged_tokens = tokens._replace(
        codes=tokens.codes + is_negated * len(tokens.names),
        names=pa.concat_arrays([tokens.names, negated_names]),
    )
    return tagged_tokens.where(~(is_negator | is_punctuation)).tally()[0]


def split_words(texts: pa.Array) -> Terms:
    """Split texts into lowercase alphanumeric words, preserving order and duplicates."""
    return _tokenize(texts, keep=lambda tokens: ~tokens.among(list(PUNCTUATION)))


def split_features(texts: pa.Array) -> Terms:
    """Return each text's distinct words except negators, prefixing negated words with ``not_``."""
    return _extract_features(_tokenize(texts))


def features(text: Column | str) -> Column:
    """Return an array of each text's distinct features, in no guaranteed order."""

    @F.arrow_udf(_STRING_ARRAY_TYPE)
    def list_features(texts: pa.Array) -> pa.Array:
        return split_features(texts).lists()

    return list_features(text)


def tokens_and_features(text: Column | str) -> Column:
    """Return a struct of ``tokens`` (words and punctuation, in order) and ``features`` per text."""

    @F.arrow_udf(
        StructType()
        .add("tokens", _STRING_ARRAY_TYPE)
        .add("features", _STRING_ARRAY_TYPE)
    )
    def list_tokens(texts: pa.Array) -> pa.Array:
        tokens = _tokenize(texts)
        field_arrays = [tokens.lists(), _extract_features(tokens).lists()]
        return pa.StructArray.from_arrays(field_arrays, ["tokens", "features"])

    return list_tokens(text)


def make_feature_scorer(
    model: Broadcast, weight_type: DataType
) -> Callable[[Column], Column]:
    """Build a UDF that counts features found in a broadcast Arrow table and sums their weights."""

    @F.arrow_udf(
        StructType().add("matched_features", IntegerType()).add("score", weight_type)
    )
    def score_features(texts: pa.Array) -> pa.Array:
        vocabulary, weights = (
            column.combine_chunks() for column in model.value.columns
        )
        base_words = pc.replace_substring(vocabulary, NEGATED_PREFIX, "")
        relevant_tokens = pa.concat_arrays(
            [base_words, pa.array([*NEGATORS, *PUNCTUATION], base_words.type)]
        )
        text_features = _extract_features(
            _tokenize(texts, keep=lambda tokens: tokens.among(relevant_tokens))
        )
        vocab_indices = (
            pc.index_in(text_features.names, vocabulary)
            .fill_null(-1)
            .to_numpy()[text_features.codes]
        )
        rows = text_features.rows[vocab_indices >= 0]
        vocab_indices = vocab_indices[vocab_indices >= 0]

        match_counts = np.bincount(rows, minlength=len(texts)).astype(np.int32)
        scores = np.zeros(len(texts), weights.type.to_pandas_dtype())
        np.add.at(scores, rows, weights.to_numpy()[vocab_indices])
        return pa.StructArray.from_arrays(
            [pa.array(match_counts), pa.array(scores, mask=match_counts == 0)],
            ["matched_features", "score"],
        )

    return score_features


def make_term_counter(
    tokenizer: Callable[[pa.Array], Terms], once_per_text: bool, min_frequency: float
) -> Callable:
    """Build a ``mapInArrow`` function that maps (group, text) to per-batch (group, term, count)."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = batch[0].dictionary_encode(null_encoding="encode")
            groups = encoded.dictionary
            group_indices = encoded.indices.to_numpy().astype(np.int64)
            terms = (
                tokenizer(batch[1]).tally()[0] if once_per_text else tokenizer(batch[1])
            )
            # Re-key the terms by group so that counts are aggregated across its texts.
            grouped_terms = terms._replace(
                rows=group_indices[terms.rows], size=len(groups)
            )
            totals = np.bincount(
                group_indices if once_per_text else grouped_terms.rows,
                minlength=len(groups),
            )
            terms, counts = grouped_terms.tally()
            is_frequent = counts > min_frequency * totals[terms.rows]
            terms = terms.where(is_frequent)
            counts = counts[is_frequent]

            column_names = [batch.schema.names[0], "term", "count"]
            output_arrays = [
                groups.take(terms.rows),
                terms.names.take(terms.codes),
                counts,
            ]
            yield pa.record_batch(output_arrays, column_names)
            yield pa.record_batch(
                [groups, pa.nulls(len(groups), pa.string()), totals], column_names
            )

    return count_terms
