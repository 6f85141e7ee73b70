"""Split documents into chunks of token ids using a ``tokenizers`` tokenizer file."""

from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from starsift.llm.arrays import (
    SLICE_BYTES,
    Lists,
    byte_lengths,
    gather,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
    split_words,
)

# Token ids are stored as raw little-endian integers so that training jobs can memory-map them.
ID_TYPE = np.dtype("<u4")

# Each task clears its cache of encoded words once it exceeds this many entries.
WORD_CACHE_SIZE = 1_000_000
WORDS_PER_CALL = 256

# Lowercase Latin-1 letters, which a tokenizer preprocesses independently of adjacent letters.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
TRAILING_PUNCTUATION_PATTERN = f"([{LETTERS}])([.,;:!?]+)$"
PROBE_TEXT = " The Quick,  brown\nfoxes' café... isn't 12.5 ÉTÉ?!"


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into chunks of up to ``max_length`` ids.

    Returns one row per chunk with ``doc_id``, ``start``, ``length``, the document's ``doc_tokens``,
    and ``ids`` as ``ID_TYPE`` bytes. Null or empty text yields only the EOS token. Rows are chunked
    independently, so duplicate rows produce duplicate chunks.

    ``by_word`` encodes each distinct word only once per task, which is several times faster. It
    requires a case-insensitive tokenizer that drops whitespace and splits letters from punctuation,
    and raises ``ValueError`` otherwise.
    """
    tokenizer_bytes = Path(tokenizer_path).read_bytes()
    if by_word and not Encoder(tokenizer_bytes).works_by_word():
        raise ValueError(
            f"{tokenizer_path} does not encode words independently of each other"
        )
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_bytes)
    schema = StructType().add("doc_id", documents.select("doc_id").schema[0].dataType)
    schema.add("start", "long").add("length", "long").add("doc_tokens", "long").add(
        "ids", "binary"
    )
    column_names = schema.names

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        encode = encoder.encode_by_word if by_word else encoder.encode
        for batch in batches:
            for row_slice in slice_by_size(
                byte_lengths(batch["text"]), 2 * SLICE_BYTES
            ):
                tokens = encode(batch["text"][row_slice])
                ids = np.insert(tokens.values, tokens.offsets[1:], eos_id).astype(
                    ID_TYPE
                )
                doc_lengths = np.diff(tokens.offsets) + 1
                chunk_counts = -(-doc_lengths // max_length)
                doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
                starts = (
                    concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
                    * max_length
                )
                lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
                chunks = Lists(ids, lengths_to_offsets(lengths)).to_binary()
                doc_ids = batch[0][row_slice].take(doc_indices)
                yield pa.record_batch(
                    [doc_ids, starts, lengths, doc_lengths[doc_indices], chunks],
                    column_names,
                )

    texts = documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return texts.mapInArrow(chunk_batches, schema)


class Encoder:
    """A tokenizer for Arrow arrays that adds no special tokens, padding or truncation."""

    def __init__(self, tokenizer_bytes: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._spellings = str.maketrans(
            {letter: self._spelling(letter) for letter in LETTERS}
        )
        self._forget()

    def encode(self, texts: pa.Array) -> Lists:
        ids = [
            np.array(
                self._tokenizer.encode(text or "", add_special_tokens=False).ids,
                np.uint32,
            )
            for text in texts.to_pylist()
        ]
        return Lists(
            np.concatenate([np.empty(0, np.uint32), *ids]),
            lengths_to_offsets([*map(len, ids)]),
        )

    def encode_by_word(self, texts: pa.Array) -> Lists:
        words = split_words(texts.cast(pa.string()))
        segments = split_words(
            pc.replace_substring_regex(
                words.names, TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
            )
        )
        cache_indices = self._remember(segments.names)
        word_ids = gather(
            self._ids,
            cache_indices[segments.codes],
            lengths_to_offsets(segments.lengths),
        ).to_arrow()
        return gather(word_ids, words.codes, lengths_to_offsets(words.lengths))

    def works_by_word(self) -> bool:
        probe = pa.array([PROBE_TEXT])
        return np.array_equal(
            self.encode(probe).values, self.encode_by_word(probe).values
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the given distinct words, encoding and caching any misses."""
        if len(self._words) > WORD_CACHE_SIZE:
            self._forget()
        # Build the hash table from the small input and probe it with the much larger cache.
        hits = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
        is_plain = pc.equal(pc.utf8_ltrim(words, LETTERS), "").to_numpy(
            zero_copy_only=False
        )
        for mask, encode in (
            (is_plain, self._encode_plain),
            (~is_plain, self._encode_words),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            ids = encode(words.take(misses).to_numpy(zero_copy_only=False))
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._ids = pa.concat_arrays([self._ids, ids.to_arrow()])
        return cache_indices

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _spelling(self, letter: str) -> str:
        """Return a letter after normalization and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(letter) if normalizer else letter
        return (
            pre_tokenizer.pre_tokenize_str(normalized)[0][0]
            if pre_tokenizer
            else normalized
        )

    def _encode_plain(self, words: np.ndarray) -> Lists:
        """Encode words containing only ``LETTERS`` directly with the model; they need no splitting."""
        ids, offsets = [], [0]
        normalized_words = " ".join(words).translate(self._spellings).split()
        for tokens in map(self._tokenizer.model.tokenize, normalized_words):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return Lists(np.array(ids, np.uint32), np.array(offsets))

    def _encode_words(self, words: np.ndarray) -> Lists:
        ids, counts = [], [np.empty(0, np.int64)]
        for batch in batched(words, WORDS_PER_CALL):
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            counts.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        return Lists(
            np.array(ids, np.uint32), lengths_to_offsets(np.concatenate(counts))
        )
