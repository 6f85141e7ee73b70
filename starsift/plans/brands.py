"""Jobs that compare brands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import brands, segments, sketches
from starsift.operators.totals import aggregate_ratings
from starsift.plans.sentiment import labelled_reviews
from starsift.sources.store import TableStore
from starsift.sources.tables import SourceTables


def brand_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish review count, mean rating and mean price per known brand, from the raw sources."""
    tables = SourceTables(spark, data_dir)
    report = brands.brand_stats(aggregate_ratings(tables.reviews), tables.products)
    return TableStore(spark, output_dir).publish("brand_stats", report)


def corrected_brand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute brand statistics from deduplicated listings and reviews.

    Mean prices are not weighted by review count.
    """
    tables = SourceTables(spark, data_dir)
    return brands.corrected_brand_stats(tables.reviews, tables.products)


def brand_price_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and regression slope of rating against price across all brands."""
    tables = SourceTables(spark, data_dir)
    return brands.price_rating_correlation(
        aggregate_ratings(tables.reviews), tables.products
    )


def brand_sentiment_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brand's positive review share and flag high rating/sentiment mismatch rates."""
    tables = SourceTables(spark, data_dir)
    return brands.sentiment_mismatch(labelled_reviews(tables), tables.products)


def brand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster brands into four market segments by price level and rating."""
    tables = SourceTables(spark, data_dir)
    return segments.cluster_brands(
        brands.compute_brand_positioning(tables.reviews, tables.products)
    )


def approx_brand_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct reviewer count for each brand, per year and overall."""
    tables = SourceTables(spark, data_dir)
    return sketches.estimate_brand_reviewers(tables.reviews, tables.products)
