"""Jobs that clean the source tables and report on the dropped rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.periods import review_month, review_year
from starsift.functions.reviews import length_category, sentiment_index, star_class
from starsift.operators import cleaning, quality
from starsift.sources.tables import SourceTables


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete reviews and deduplicate by product and text, keeping the first occurrence."""
    return cleaning.clean_reviews(SourceTables(spark, data_dir).reviews).select(
        "review_id", "asin", "review_text", "overall", "helpful", "unix_review_time"
    )


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalogue by product and brand, and add numeric prices and a price tier."""
    return cleaning.clean_products(SourceTables(spark, data_dir).products).select(
        "product_row_id",
        "asin",
        "brand",
        "price",
        "strict_price",
        "lenient_price",
        "price_tier",
    )


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each raw review's star class, votes, length and period for exploratory analysis."""
    return cleaning.with_review_metrics(SourceTables(spark, data_dir).reviews).select(
        "review_id",
        "asin",
        "overall",
        star_class().alias("sentiment"),
        sentiment_index(star_class()).alias("sentiment_index"),
        "vote_count",
        "review_length",
        length_category().alias("length_category"),
        review_month().alias("review_month"),
        review_year().alias("review_year"),
    )


def profile_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns, types, row counts and null counts of the three source tables."""
    tables = SourceTables(spark, data_dir)
    names = ["reviews", "products", "recommendations"]
    return reduce(
        DataFrame.unionByName, [quality.profile_table(n, tables.read(n)) for n in names]
    )


def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows that reports would silently drop or misread, per data quality rule."""
    tables = SourceTables(spark, data_dir)
    return (
        quality.validate_reviews(tables.reviews, tables.products)
        .unionByName(quality.validate_products(tables.products))
        .unionByName(quality.validate_recommendations(tables.recommendations))
    )


def reconcile_result_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the cleaned and raw result tables by counting raw reviews per outcome."""
    tables = SourceTables(spark, data_dir)
    return quality.reconcile_review_counts(tables.reviews, tables.products)


def catalogue_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products with duplicate listings, their conflicting values and the join fan-out."""
    tables = SourceTables(spark, data_dir)
    return quality.catalogue_conflicts(tables.reviews, tables.products)
