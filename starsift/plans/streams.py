"""Streaming jobs that process all available source data and return the stored result.

When rerun with the same ``output_dir``, a job reads only the files added since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.scoring import SentimentModel
from starsift.sources.store import TableStore
from starsift.sources.tables import SourceTables
from starsift.streaming import ingest, reports


def stream_review_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new review files, quarantine corrupt lines, and return a per-file report."""
    tables = SourceTables(spark, data_dir)
    store = TableStore(spark, output_dir)
    ingest.load_review_files(tables.stream("source_files"), store).awaitTermination()
    return ingest.build_file_report(store)


def stream_clean_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming reviews and deduplicate them by product and review text."""
    tables = SourceTables(spark, data_dir)
    store = TableStore(spark, output_dir)
    ingest.clean_review_stream(tables.stream("reviews"), store).awaitTermination()
    return store.read(ingest.CLEAN_REVIEWS).drop("text_key")


def stream_score_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich incoming reviews with sentiment and brand, and append them to a table."""
    tables = SourceTables(spark, data_dir)
    store = TableStore(spark, output_dir)
    reviews = tables.stream("reviews")
    model = SentimentModel(tables.lexicon)
    ingest.score_review_stream(
        reviews, tables.products, model, store
    ).awaitTermination()
    return store.read(ingest.SCORED_REVIEWS)


def stream_monthly_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the monthly review table, correcting past months for late-arriving reviews."""
    tables = SourceTables(spark, data_dir)
    store = TableStore(spark, output_dir)
    reviews = tables.stream("reviews")
    reports.track_monthly_reviews(reviews, tables.products, store).awaitTermination()
    return store.read(reports.MONTHLY_REVIEWS)


def stream_brand_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the brand statistics table, including brands with no reviews yet."""
    tables = SourceTables(spark, data_dir)
    store = TableStore(spark, output_dir)
    reports.track_brand_stats(
        tables.stream("reviews"), tables.products, store
    ).awaitTermination()
    return store.read(reports.BRAND_STATS)


def stream_recommendation_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update sentiment per recommendation answer from the review and recommendation streams."""
    tables = SourceTables(spark, data_dir)
    store = TableStore(spark, output_dir)
    reviews = tables.stream("reviews")
    recommendations = tables.stream("recommendations")
    model = SentimentModel(tables.lexicon)
    reports.track_answer_sentiment(
        reviews, recommendations, model, store
    ).awaitTermination()
    return store.read(reports.ANSWER_SENTIMENT)


def stream_negative_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update alerts for products with a burst of negative reviews in a seven-day window."""
    tables = SourceTables(spark, data_dir)
    store = TableStore(spark, output_dir)
    reports.track_negative_bursts(tables.stream("reviews"), store).awaitTermination()
    return store.read(reports.NEGATIVE_BURSTS)
