"""Test the BPE codec against tiktoken."""

import base64
import hashlib
import random
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsift.llm import jobs
from starsift.llm.byte_pairs import (
    SPLIT_PATTERN,
    MAX_MATRIX_WIDTH,
    BytePairCodec,
    Vocabulary,
)
from tests.llm.corpora import read_texts
from tests.support import assert_same_rows, create_dataframe, to_tuples


def load(name: str) -> tuple[Vocabulary, tiktoken.Encoding]:
    lines = [
        line.split()
        for line in Path(jobs.resolve_tokenizer_path(name)).read_bytes().splitlines()
    ]
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference_encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Vocabulary.from_ranks(ranks), reference_encoding


@pytest.fixture(
    scope="module", params=[jobs.BYTE_PAIR_RANKS, "byte_bpe_multi_50k.tiktoken"]
)
def check(request):
    vocabulary, reference_encoding = load(request.param)

    def assert_round_trip(texts: list[str]) -> None:
        ids = vocabulary.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == [
            reference_encoding.encode_ordinary(text) for text in texts
        ]
        assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]

    return assert_round_trip


def test_job_matches_tiktoken(spark, corpus_dir):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    _, reference_encoding = load(jobs.BYTE_PAIR_RANKS)
    expected = [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text or ""))
        for doc_id, text in read_texts(corpus_dir).items()
        for ids in [reference_encoding.encode_ordinary(text or "")]
    ]
    assert_same_rows(jobs.byte_pair_round_trip(spark, corpus_dir), expected)


@settings(deadline=None)
@given(st.lists(st.text("  \n\t\r\x1c\x85  　'stlveà1٣.=語😀\0")))
def test_round_trips_mixed_whitespace_and_character_classes(check, texts):
    check(texts)


def test_round_trips_assigned_unicode_characters(check):
    chars = [
        chr(n)
        for n in range(0x20000)
        if unicodedata.category(chr(n)) not in ("Cn", "Cs")
    ]
    check([f"a{char}'s {char} 1{char}\n\n{char}" for char in chars])


def test_round_trips_pretokens_below_and_above_max_matrix_width(check):
    rng = random.Random(1)
    lengths = [MAX_MATRIX_WIDTH - 1, MAX_MATRIX_WIDTH, MAX_MATRIX_WIDTH + 1, 20_001]
    alphabets = ["a", "=", " ", "01", "etaoinshr", "語é"]
    check(
        [
            "".join(rng.choices(alphabet, k=length))
            for alphabet in alphabets
            for length in lengths
        ]
    )


def test_unknown_ids_decode_to_null_and_invalid_utf8_is_replaced(spark):
    codec = BytePairCodec(spark, jobs.resolve_tokenizer_path(jobs.BYTE_PAIR_RANKS))
    ids_df = create_dataframe(
        spark,
        "ids array<int>",
        [(ids,) for ids in ([64], [], None, [None], [-1], [10**6])],
    )
    assert to_tuples(ids_df.select(codec.decode("ids"))) == [
        (b"a",),
        (b"",),
        *[(None,)] * 4,
    ]
    # The invalid UTF-8 byte is intentional.
    invalid_utf8 = F.lit(b"a\xffb").cast("string")
    assert (
        spark.range(1).select(codec.decode(codec.encode(invalid_utf8))).first()[0]
        == "a�b".encode()
    )
