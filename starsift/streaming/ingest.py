"""Streaming jobs that append incoming reviews to tables with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starsift.functions.columns import digest
from starsift.functions.records import detect_file_format
from starsift.operators.cleaning import is_complete_review
from starsift.operators.joins import join_salted
from starsift.operators.ordering import keep_first
from starsift.operators.scoring import SentimentModel, get_product_brands
from starsift.sources.deliveries import LandingTable
from starsift.sources.loaders import load_reviews
from starsift.sources.store import TableStore
from starsift.streaming.runner import compacted, filter_by_batch_keys, start_stream
from starsift.workspace import materialize_table

LOADED_FILES = "loaded_files"
LOADED_REVIEWS = "loaded_reviews"
QUARANTINE = "quarantine"
CLEAN_REVIEWS = "clean_reviews"
SCORED_REVIEWS = "scored_reviews"


def load_review_files(
    files: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Parse incoming review files into ``loaded_reviews``, sending corrupt lines to ``quarantine``.

    The ``loaded_files`` table records every ingested file, including empty ones.
    """
    files = files.where(
        (F.col("dataset") == "reviews") & (detect_file_format() == "json")
    )

    def select_valid(df: DataFrame) -> DataFrame:
        return df.where("corrupt_record IS NULL").drop("corrupt_record")

    def select_corrupt(df: DataFrame) -> DataFrame:
        return df.where("corrupt_record IS NOT NULL").select(
            "file_name", "corrupt_record"
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with compacted(load_reviews(LandingTable(batch))) as records:
            store.append(LOADED_REVIEWS, select_valid(records), batch_id=batch_id)
            store.append(QUARANTINE, select_corrupt(records), batch_id=batch_id)
        store.append(LOADED_FILES, batch.select("file_name"), batch_id=batch_id)

    parsed_df = load_reviews(LandingTable(files))
    store.create(LOADED_REVIEWS, select_valid(parsed_df).schema)
    store.create(QUARANTINE, select_corrupt(parsed_df).schema)
    store.create(LOADED_FILES, "file_name string")
    return start_stream(files, store, LOADED_REVIEWS, write_batch, interval)


def build_file_report(store: TableStore) -> DataFrame:
    """Return valid and corrupt row counts and mean rating per file from ``load_review_files``."""
    valid_df = store.read(LOADED_REVIEWS).selectExpr(
        "file_name", "true AS good", "overall"
    )
    corrupt_df = store.read(QUARANTINE).selectExpr("file_name", "false AS good")
    records = valid_df.unionByName(corrupt_df, allowMissingColumns=True)
    combined_df = records.unionByName(
        store.read(LOADED_FILES), allowMissingColumns=True
    )
    return combined_df.groupBy("file_name").agg(
        F.expr("count_if(good) AS good_rows"),
        F.expr("count_if(NOT good) AS bad_rows"),
        F.avg("overall").alias("avg_stars"),
    )


def clean_review_stream(
    reviews: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate complete reviews by product and text, appending the first to ``clean_reviews``.

    The target table serves as the deduplication state: each batch is checked against its stored
    text digests. The initial backfill has nothing to check against and runs in a single pass.
    """
    columns = ["asin", "review_text", "review_id", "overall"]
    keys = ["text_key", "asin"]
    keyed_df = reviews.where(is_complete_review()).select(
        *columns, digest("review_text").alias("text_key")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        existing_df = store.read(CLEAN_REVIEWS)
        is_initial_load = not store.state(CLEAN_REVIEWS).rows
        if is_initial_load:
            # Tell the optimizer the table is empty, or Spark shuffles the batch keys for the join.
            existing_df = existing_df.limit(0)
        with compacted(
            keep_first(batch, keys, ["review_id"]), read_once=is_initial_load
        ) as deduped_df:
            existing_keys = filter_by_batch_keys(
                existing_df.select(*keys), deduped_df, keys
            )
            store.append(
                CLEAN_REVIEWS,
                deduped_df.join(existing_keys, keys, "left_anti"),
                batch_id=batch_id,
            )

    store.create(CLEAN_REVIEWS, keyed_df.schema)
    return start_stream(keyed_df, store, CLEAN_REVIEWS, write_batch, interval)


def score_review_stream(
    reviews: DataFrame,
    products: DataFrame,
    model: SentimentModel,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Score complete reviews and append one row per review and brand to ``scored_reviews``."""
    schema = StructType.fromDDL(
        "review_id bigint, brand string, asin string, predicted_sentiment string, "
        "sentiment_index int, overall double"
    )
    brands = materialize_table(get_product_brands(products))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored_df = join_salted(model.label(batch), brands, batch).select(*schema.names)
        store.append(SCORED_REVIEWS, scored_df, batch_id=batch_id)

    complete_reviews = reviews.where(is_complete_review()).select(
        "review_id", "asin", "review_text", "overall"
    )
    store.create(SCORED_REVIEWS, schema)
    return start_stream(complete_reviews, store, SCORED_REVIEWS, write_batch, interval)
