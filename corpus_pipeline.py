"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the full output of the previous one. Every stage except the last preserves the
input schema: ``n_chars`` is kept in sync with the text, and extra columns pass through unchanged
regardless of their names. Texts are never truncated, any value may be null, and empty input yields
empty output. Duplicate rows are processed identically until near-deduplication keeps one of them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import (
    boilerplate,
    credentials,
    jobs,
    near_duplicates,
    packing,
    quality,
)
from starsift.llm.rows import unwrap_columns, wrap_columns
from starsift.session import build_session
from starsift.workspace import materialize_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality(docs, language=F.col("lang"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source and drop documents that contain only boilerplate."""
    cleaned_df = boilerplate.remove_boilerplate(
        _wrap_documents(docs, "source"), host="source"
    )
    return _unwrap_and_update_char_count(
        cleaned_df.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and their associated accounts and hosts with a redaction marker."""
    return _unwrap_and_update_char_count(
        credentials.redact_secrets(_wrap_documents(docs))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    chunks_df = jobs.build_training_chunks(docs)
    return packing.pack_chunks(chunks_df).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result."""
    docs = jobs.read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _wrap_documents(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Wrap the input columns so that count columns added by an operator cannot overwrite them."""
    return wrap_columns(
        docs, **{name: F.col(name) for name in ("doc_id", "text", *extra_columns)}
    )


def _unwrap_and_update_char_count(wrapped_df: DataFrame) -> DataFrame:
    docs = unwrap_columns(wrapped_df, text=F.col("text"))
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the padded sequences")
    parser.add_argument("--pad-id", type=int, default=0)
    options = parser.parse_args()
    packed = run(build_session(), options.data_dir)
    packing.assemble_sequences(packed, options.pad_id).write.parquet(options.output_dir)
