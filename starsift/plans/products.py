"""Product-level jobs: review trends, variants and bias-adjusted ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import adjustment, scorecards, trends, variants
from starsift.plans.sentiment import labelled_reviews
from starsift.sources.store import TableStore
from starsift.sources.tables import SourceTables


def monthly_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the review count and mean rating per catalogued product and UTC month."""
    tables = SourceTables(spark, data_dir)
    totals = trends.aggregate_by_month(tables.reviews)
    report = trends.build_period_report(totals, tables.products, "review_month")
    return TableStore(spark, output_dir).publish("monthly_reviews", report)


def yearly_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the review count and mean rating per catalogued product and UTC year."""
    tables = SourceTables(spark, data_dir)
    totals = trends.aggregate_by_year(tables.reviews)
    report = trends.build_period_report(totals, tables.products, "review_year")
    return TableStore(spark, output_dir).publish("yearly_reviews", report)


def product_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly review counts and three-month rolling mean rating."""
    tables = SourceTables(spark, data_dir)
    return trends.compute_monthly_trend(tables.reviews, tables.products)


def product_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a row per product: its first category, rating, sentiment and most voted review."""
    tables = SourceTables(spark, data_dir)
    report = scorecards.build_product_scorecards(
        labelled_reviews(tables), tables.products
    )
    return TableStore(spark, output_dir).publish("product_scorecard", report)


def rating_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a product was rated at least one star below its historical mean."""
    return trends.detect_rating_drops(SourceTables(spark, data_dir).reviews)


def reviewer_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product ratings adjusted for reviewer bias and small sample sizes."""
    return adjustment.compute_adjusted_ratings(SourceTables(spark, data_dir).reviews)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ASINs that co-occur in recommendations into families and aggregate their reviews."""
    tables = SourceTables(spark, data_dir)
    return variants.find_product_families(tables.recommendations, tables.reviews)


def fill_missing_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing brands from the nearest variant so brand reports can cover those products."""
    tables = SourceTables(spark, data_dir)
    return variants.infer_missing_brands(tables.recommendations, tables.products)
