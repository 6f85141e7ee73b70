"""Remove incomplete and duplicate rows from the source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from starsift.functions.catalogue import (
    is_known_brand,
    lenient_price,
    listed_ids,
    price_tier,
    recommends,
    strict_price,
)
from starsift.functions.columns import ColumnOrName, column, digest
from starsift.functions.reviews import clean_rating, review_length, vote_count
from starsift.operators.ordering import keep_first

# Deduplication keeps the row that was loaded first.
FIRST_REVIEW_ORDER = ("review_id",)
FIRST_LISTING_ORDER = ("product_row_id",)


def cast_columns(
    df: DataFrame, column_types: Mapping[str, DataType | str]
) -> DataFrame:
    """Cast the named columns; values that cannot be cast become null."""
    return df.withColumns(
        {
            name: column(name).try_cast(data_type)
            for name, data_type in column_types.items()
        }
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, e.g. after a sum has widened a decimal."""
    return df.select(*[column(field.name).cast(field.dataType) for field in schema])


def is_complete_review() -> Column:
    """Check that a review has a product, text and rating. NaN counts as missing; empty text does not."""
    return (
        F.col("asin").isNotNull()
        & F.col("review_text").isNotNull()
        & clean_rating().isNotNull()
    )


def clean_reviews(
    reviews: DataFrame, order_by: Sequence[ColumnOrName] = FIRST_REVIEW_ORDER
) -> DataFrame:
    """Drop incomplete reviews and deduplicate by product and exact text.

    The first row by ``order_by`` is kept. Duplicates are matched on a digest of the text, so the
    text is not shuffled as long as derived columns are computed beforehand and the text itself is
    not selected afterwards.
    """
    return keep_first(
        reviews.where(is_complete_review()), [digest("review_text"), "asin"], order_by
    )


def with_review_metrics(reviews: DataFrame) -> DataFrame:
    """Add ``vote_count`` and ``review_length``."""
    return reviews.withColumns(
        {"vote_count": vote_count(), "review_length": review_length()}
    )


def clean_products(
    products: DataFrame, order_by: Sequence[ColumnOrName] = FIRST_LISTING_ORDER
) -> DataFrame:
    """Deduplicate listings by product and brand, adding strict and lenient prices and a price tier."""
    listings = keep_first(
        products.dropna(subset=["asin", "brand"]), ["asin", "brand"], order_by
    )
    prices = {"strict_price": strict_price(), "lenient_price": lenient_price()}
    return listings.withColumns(prices).withColumn(
        "price_tier", price_tier("strict_price")
    )


def get_first_listings(products: DataFrame) -> DataFrame:
    """Return the first listing for each product."""
    return keep_first(products.where("asin IS NOT NULL"), ["asin"], FIRST_LISTING_ORDER)


def filter_branded_products(products: DataFrame) -> DataFrame:
    """Return the products whose first listing has a known brand."""
    return get_first_listings(products).where(is_known_brand())


def explode_recommendations(
    recommendations: DataFrame, *, normalize: bool = False
) -> DataFrame:
    """Explode each recommendation into one row per listed ``asin``.

    By default, ids and answers keep their raw values. ``normalize`` cleans the id list and converts
    ``do_recommend`` to a boolean.
    """
    if normalize:
        recommendations = recommendations.withColumn("do_recommend", recommends())
    return recommendations.withColumn(
        "asin", F.explode(listed_ids(normalize=normalize))
    )
