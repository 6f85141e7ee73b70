"""Jobs that compare categories and price tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import categories, forecasting, reception
from starsift.operators.cleaning import clean_products, clean_reviews
from starsift.operators.scoring import join_brands_to_totals
from starsift.operators.totals import FLOAT_STARS_MEAN, aggregate_ratings
from starsift.sources.store import TableStore
from starsift.sources.tables import SourceTables


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the catalogue's nested category strings and explode them into one row per entry."""
    return categories.explode_categories(SourceTables(spark, data_dir).products)


def category_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish review count, mean rating and mean price per category, from the raw sources."""
    tables = SourceTables(spark, data_dir)
    report = categories.category_stats(
        aggregate_ratings(tables.reviews), tables.products
    )
    return TableStore(spark, output_dir).publish("category_stats", report)


def category_tree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up review statistics through the category hierarchy.

    Categories with the same name but different parents are aggregated separately.
    """
    tables = SourceTables(spark, data_dir)
    return categories.category_tree_stats(tables.reviews, tables.products)


def price_tier_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mean rating per price tier, to show whether ratings increase with price."""
    tables = SourceTables(spark, data_dir)
    totals = aggregate_ratings(clean_reviews(tables.reviews), stars=FLOAT_STARS_MEAN)
    listings = clean_products(tables.products)
    report = reception.price_tier_ratings(
        join_brands_to_totals(totals, tables.products), listings
    )
    return TableStore(spark, output_dir).publish("df_price_rating", report)


def category_price_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean rating of each price tier within a category with the category mean."""
    tables = SourceTables(spark, data_dir)
    return categories.category_price_ratings(tables.reviews, tables.products)


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most reviewed products per category and year."""
    tables = SourceTables(spark, data_dir)
    return categories.get_top_products(tables.reviews, tables.products)


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly review seasonality per category, for inventory and campaign planning."""
    tables = SourceTables(spark, data_dir)
    return categories.category_seasonality(tables.reviews, tables.products)


def forecast_category_reviews(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Forecast monthly review counts per category for ``year``, alongside the actual counts."""
    tables = SourceTables(spark, data_dir)
    return forecasting.forecast_categories(tables.reviews, tables.products, year)
