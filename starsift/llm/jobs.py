"""Ready-to-run jobs: each applies one operator to all of ``documents.parquet`` in a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import (
    boilerplate,
    credentials,
    fingerprints,
    language_model,
    near_duplicates,
    packing,
    quality,
    repeated_spans,
    sharding,
    tokenizing,
)
from starsift.llm.byte_pairs import BytePairCodec
from starsift.llm.rows import alias_columns, read_parquet_parallel, text_or_empty

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents with enough partitions to use every core."""
    return read_parquet_parallel(
        spark, f"{str(data_dir).rstrip('/')}/documents.parquet"
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(base_dir, name)


def build_training_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents with the word-level vocabulary and chunk to the sequence length."""
    path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    max_length = packing.SEQUENCE_LENGTH
    return tokenizing.tokenize_and_chunk(
        documents, path, END_OF_DOCUMENT, max_length, by_word=True
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a trigram model on an 80% split of the documents and score all of them."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    documents = read_documents(spark, data_dir)
    return language_model.train_and_score(documents, ~fold.eqNullSafe(1), model_dir)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack chunks into 2048-token sequences and return each chunk's position and checksum."""
    chunks = build_training_chunks(read_documents(spark, data_dir), tokenizer_dir)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def document_sketches(
    spark: SparkSession, data_dir: str, scale: int = fingerprints.SCALE
) -> DataFrame:
    """Compute a scaled sketch per document that can be stored, then compared or merged later."""
    sketch = fingerprints.sketch("text", scale).alias("sketch")
    return read_documents(spark, data_dir).select("doc_id", sketch)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in each document, with counts and a digest of context-independent matches."""
    kinds = [
        pattern.kind
        for pattern in credentials.CREDENTIAL_PATTERNS
        if pattern.strong_from
    ]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return credentials.find_secrets(
        read_documents(spark, data_dir), with_names=True
    ).select(
        "doc_id",
        *[F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda span: span["linked"]))
        .cast("long")
        .alias("n_linked"),
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """BPE-encode and decode each document, returning its token count and digests of both forms."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_PAIR_RANKS, tokenizer_dir))
    encoded = read_documents(spark, data_dir).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    summary_cols = alias_columns(
        n_tokens=F.size("ids").cast("long"),
        ids_sha256=F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256),
        decoded_sha256=F.sha2(codec.decode("ids"), 256),
    )
    return encoded.select("doc_id", *summary_cols)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate quality rules; ``base_failed`` flags documents that are too short or repetitive."""
    evaluated = quality.evaluate_quality(
        read_documents(spark, data_dir), language=F.col("lang")
    )
    base_failed = F.arrays_overlap(
        "broken_rules", F.lit(["word_count", "repeated_words"])
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", "broken_rules"
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = 24
) -> DataFrame:
    """Return each document's shard and slot, plus its shard after scaling out by one shard."""
    text = text_or_empty()
    # Record size is the text's byte length plus 8 bytes for the id.
    summary = alias_columns(
        size=F.octet_length(text).cast("long") + 8, text_crc32=F.crc32(text)
    )
    records = read_documents(spark, data_dir).select(
        "doc_id", *summary, F.lit("key").alias("law")
    )
    new_shard = sharding.rendezvous_shard("doc_id", [1] * (shards + 1))
    return sharding.assign_shards(records, [1] * shards).withColumn(
        "grown_shard", new_shard
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans from each document that already occur earlier in the corpus."""
    cleaned = repeated_spans.remove_repeated_spans(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_removed_sentences", "n_removed_words")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many documents from the same source."""
    cleaned = boilerplate.remove_boilerplate(
        read_documents(spark, data_dir), host="source"
    )
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_removed_lines")


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    return near_duplicates.cluster_near_duplicates(
        read_documents(spark, data_dir), shingle_words
    )
