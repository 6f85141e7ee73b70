"""Test that packing preserves all tokens, fills sequences and matches greedy per-chunk placement."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.llm import jobs
from starsift.llm.packing import assemble_sequences, pack_chunks, plan_packing_patterns
from starsift.llm.tokenizing import LETTERS, Encoder, tokenize_and_chunk
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, read_texts
from tests.support import create_dataframe, to_tuples


def expected_ids(tokenizer_name: str, texts: dict) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path(tokenizer_name))
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    return {doc_id: [*tokens.ids, 1] for doc_id, tokens in zip(texts, encoded)}


def assert_contiguous_packing(
    chunks: list[dict], group_col: str, offset_col: str
) -> dict[int, int]:
    group_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        assert chunk[offset_col] == group_lengths[chunk[group_col]]
        group_lengths[chunk[group_col]] += chunk["length"]
    return group_lengths


def test_packs_each_token_once_with_minimal_padding(spark, corpus_dir):
    ids_by_doc = expected_ids(jobs.PACKING_TOKENIZER, read_texts(corpus_dir))
    chunks = jobs.packed_pieces(spark, corpus_dir).toArrow().to_pylist()
    for chunk in chunks:
        doc_tokens = ids_by_doc[chunk["doc_id"]]
        chunk_tokens = np.array(doc_tokens[chunk["start"] :][: chunk["length"]], "<u4")
        assert (chunk["ids_crc32"], chunk["doc_tokens"]) == (
            zlib.crc32(chunk_tokens),
            len(doc_tokens),
        )
    assert assert_contiguous_packing(chunks, "doc_id", "start") == {
        doc_id: len(ids_by_doc[doc_id]) for doc_id in ids_by_doc
    }
    seq_lengths = assert_contiguous_packing(chunks, "sequence_id", "offset")
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= 2048
    )
    assert len(seq_lengths) <= 1.01 * sum(seq_lengths.values()) / 2048 + 1


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 40)))
def test_packing_patterns_match_worst_fit_decreasing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        fits = pack_lengths and pack_lengths[0] + length <= 30
        pack_lengths = sorted(
            [pack_lengths[0] + length, *pack_lengths[1:]]
            if fits
            else [length, *pack_lengths]
        )
    patterns = plan_packing_patterns(histogram, 30)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: copies * pattern.count for length, copies in pattern.runs}
        )
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)
    assert (
        sorted(pattern.filled for pattern in patterns for _ in range(pattern.count))
        == pack_lengths
    )


def test_plan_size_is_bounded_for_large_chunk_counts():
    histogram = {length: 10**12 // length for length in range(1, 513)}
    assert len(plan_packing_patterns(histogram, 512)) <= 3 * 512


def test_packing_round_trips_with_whitespace_preserving_tokenizer(spark):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(5))]
    chunks_df = tokenize_and_chunk(
        documents(spark, texts), jobs.resolve_tokenizer_path("byte_bpe_50k.json"), 1, 64
    )
    chunks_by_doc = defaultdict(dict)
    for _, token_bytes, chunks in to_tuples(
        assemble_sequences(pack_chunks(chunks_df, 64), 70_000, 64)
    ):
        ids = np.frombuffer(token_bytes, "<u4").tolist()
        unpadded_length = sum(chunk["length"] for chunk in chunks)
        assert ids[unpadded_length:] == [70_000] * (64 - unpadded_length)
        for chunk in chunks:
            chunks_by_doc[chunk["doc_id"]][chunk["start"]] = ids[chunk["offset"] :][
                : chunk["length"]
            ]
    reassembled = {
        doc_id: [token for start in sorted(chunks) for token in chunks[start]]
        for doc_id, chunks in chunks_by_doc.items()
    }
    assert reassembled == expected_ids("byte_bpe_50k.json", dict(enumerate(texts)))


def test_duplicate_chunks_get_distinct_positions_and_keep_extra_columns(spark):
    schema = "doc_id long, start long, length long, rank string, offset string"
    packed_df = pack_chunks(
        create_dataframe(spark, schema, [(None, 0, 3, "mine", "replaced")] * 5), 8
    )
    assert packed_df.columns == [
        "doc_id",
        "start",
        "length",
        "rank",
        "offset",
        "sequence_id",
    ]
    positions = sorted(to_tuples(packed_df.select("rank", "sequence_id", "offset")))
    assert positions == [
        ("mine", *position) for position in [(0, 0), (0, 3), (1, 0), (1, 3), (2, 0)]
    ]


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_chunks(
            create_dataframe(
                spark, "doc_id long, start long, length long", [(1, 0, length)]
            ),
            8,
        )


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="does not encode words independently"):
        tokenize_and_chunk(
            documents(spark, []),
            jobs.resolve_tokenizer_path("byte_bpe_50k.json"),
            1,
            8,
            True,
        )


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(
        Path(jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER)).read_bytes()
    )


@settings(deadline=None)
@given(
    st.lists(st.text(LETTERS[20:] + "st'AÉİΣ1\u0301\u00a0語.,!") | st.text("aé.,' \n"))
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    column = pa.array([*texts, " ".join(texts)], pa.string())
    per_word_ids = encoder.encode_by_word(column)
    full_text_ids = encoder.encode(column)
    assert per_word_ids.to_arrow() == full_text_ids.to_arrow()
