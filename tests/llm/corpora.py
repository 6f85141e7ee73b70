"""Helpers for building small test corpora. All text, including credentials, is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\r\n\v\f ",
    "\n\n\n",
    "one",
    "ONE",
    "two words",
    "a a a a a a a a a a a a",
    " outer  spaces \r\nand\ttabs ",
    "ÉTÉ été İ ΟΔΟΣ straße é ́alone",
    "no break spaces\u0085are\x1cletters here",
    "日本語の文。二つ目！😀👩‍👩‍👧 \U0010ffff",
    "nul\0byte ﻿ it's we'll I'M 12345 3.14",
    "<|endoftext|> and<|startoftext|>more",
    "x" * 5000,
]


def words_of(text: str | None, lower: bool = True) -> list[str]:
    text_bytes = (text or "").encode()
    return [
        word.decode() for word in (text_bytes.lower() if lower else text_bytes).split()
    ]


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = words_of(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def prose(seed: int, words: int = 120) -> str:
    """Generate seeded random sentences that mix synthetic words with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        synthetic_word = "".join(
            rng.choices("ba de ki lo mu ne pa ri so tu".split(), k=3)
        )
        token = (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.25
            else synthetic_word
        )
        return token + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0]

    return re.sub(
        r"[.\s]*\Z", ".", "".join(generate_word() for _ in range(words)), count=1
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_document_rows(texts: Iterable[str | None], source: str = "site") -> list[dict]:
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": source,
            "n_chars": len(text or ""),
        }
        for doc_id, text in enumerate(texts)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_dataframe(spark, SCHEMA, make_document_rows(texts))


def write_documents(data_dir: Path, rows: list[dict], num_files: int = 3) -> str:
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
    schema = pa.schema(zip(["doc_id", "text", "lang", "source", "n_chars"], types))
    (data_dir / "documents.parquet").mkdir(parents=True)
    for part in range(num_files):
        table = pa.Table.from_pylist(rows[part::num_files], schema)
        pq.write_table(table, data_dir / "documents.parquet" / f"part-{part}.parquet")
    return str(data_dir)


def read_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def collect_ordered_column(df: DataFrame, column: str) -> list:
    return [row[column] for _, row in sorted(collect_by_id(df).items())]
