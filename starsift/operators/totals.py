"""Pre-aggregate reviews per product before joining them to the catalogue.

Partial aggregation reduces even the most reviewed product to one row per map task, so downstream
joins avoid both review skew and review-by-listing fan-out.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName
from starsift.functions.means import ExactMean, Mean

EXACT_STARS_MEAN = ExactMean("stars")

# Cheaper floating-point totals, for means that are neither rounded nor compared.
FLOAT_STARS_MEAN = Mean("stars")


def aggregate_ratings(
    reviews: DataFrame,
    *by: ColumnOrName,
    stars: Mean = EXACT_STARS_MEAN,
    also: Iterable[Column] = (),
) -> DataFrame:
    """Compute review counts and star rating totals, grouped by product and ``by``.

    ``also`` lists additional aggregates to compute in the same pass.
    """
    grouped = reviews.where("asin IS NOT NULL").groupBy("asin", *by)
    return grouped.agg(F.count("*").alias("reviews"), *stars.totals("overall"), *also)


def roll_up(totals: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Roll up ``aggregate_ratings`` output to the coarser grain of product and ``by``."""
    return totals.groupBy("asin", *by).agg(
        F.sum("reviews").alias("reviews"), *EXACT_STARS_MEAN.merged()
    )


def count_listings(products: DataFrame) -> DataFrame:
    """Count the ``listings`` (catalogue rows) for each product."""
    return products.groupBy("asin").agg(F.count("*").alias("listings"))


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Evaluate a fixed list of aggregate structs in a single pass and return one row per struct."""
    return (
        df.groupBy().agg(F.array(*agg_structs).alias("rows")).select(F.inline("rows"))
    )
