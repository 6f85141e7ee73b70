"""Product trends over time. Windows run over monthly aggregates, never over individual reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.means import ExactMean
from starsift.functions.periods import (
    month_number,
    review_date,
    review_month,
    review_year,
)
from starsift.operators.cleaning import clean_reviews
from starsift.operators.totals import (
    EXACT_STARS_MEAN,
    count_listings,
    aggregate_ratings,
    roll_up,
)


def aggregate_by_month(reviews: DataFrame, time_zone: str | None = None) -> DataFrame:
    """Aggregate ratings by product and ``review_month`` in ``time_zone`` (UTC by default)."""
    totals = _aggregate_by_period(reviews, "month", time_zone)
    return totals.withColumn("review_month", review_month(F.col("start"))).drop("start")


def aggregate_by_year(reviews: DataFrame, time_zone: str | None = None) -> DataFrame:
    """Aggregate ratings by product and ``review_year`` in ``time_zone`` (UTC by default)."""
    totals = _aggregate_by_period(reviews, "year", time_zone)
    return totals.withColumn("review_year", review_year(F.col("start"))).drop("start")


def months_to_years(totals: DataFrame) -> DataFrame:
    """Roll up ``aggregate_by_month`` output to yearly totals without rescanning the reviews."""
    return roll_up(totals, F.substring("review_month", 1, 4).alias("review_year"))


def build_period_report(
    totals: DataFrame, products: DataFrame, period_col: str, *count_cols: str
) -> DataFrame:
    """Report the review count and rounded mean rating per catalogued product and period.

    The review count and any ``count_cols`` are multiplied by the product's number of listings.
    Pass the output of ``get_first_listings`` as ``products`` to count each review once.
    """
    return build_period_report_from_counts(
        totals, count_listings(products), period_col, *count_cols
    )


def build_period_report_from_counts(
    totals: DataFrame, listing_counts: DataFrame, period_col: str, *count_cols: str
) -> DataFrame:
    """Build the period report from precomputed ``count_listings`` output."""
    listings = F.col("listings")
    return totals.join(listing_counts, "asin").select(
        "asin",
        period_col,
        (F.col("reviews") * listings).alias("num_reviews"),
        EXACT_STARS_MEAN.rounded(2).alias("avg_stars"),
        *[(F.col(name) * listings).alias(name) for name in count_cols],
    )


def compute_monthly_trend(
    reviews: DataFrame, products: DataFrame, trailing_months: int = 3
) -> DataFrame:
    """Compute monthly review counts for each catalogued product.

    Each row also has the previous month's count, a running total and a trailing mean rating.
    """
    month_window = Window.partitionBy("asin").orderBy("month_number")
    trailing_window = month_window.rangeBetween(1 - trailing_months, 0)
    trailing_mean = ExactMean("trailing")
    sum_reviews_over = F.sum("reviews").over
    return (
        aggregate_by_month(reviews)
        .where("review_month IS NOT NULL")
        .join(products.select("asin").distinct(), "asin")
        .withColumn("month_number", month_number())
        .select(
            "asin",
            "review_month",
            F.col("reviews").alias("num_reviews"),
            F.zeroifnull(sum_reviews_over(month_window.rangeBetween(-1, -1))).alias(
                "previous_reviews"
            ),
            sum_reviews_over(month_window).alias("cumulative_reviews"),
            *EXACT_STARS_MEAN.merged(trailing_window, into=trailing_mean),
        )
        .withColumn("trailing_stars", trailing_mean.value())
        .drop(*trailing_mean.columns)
    )


def detect_rating_drops(
    reviews: DataFrame, stars: int = 1, min_reviews: int = 3
) -> DataFrame:
    """Find months when a product's clean reviews average at least ``stars`` below its prior mean."""
    month_window = Window.partitionBy("asin").orderBy("review_month")
    prior_mean = ExactMean("prior")
    return (
        aggregate_by_month(clean_reviews(reviews))
        .where("review_month IS NOT NULL")
        .select(
            "*",
            *EXACT_STARS_MEAN.merged(
                month_window.rowsBetween(Window.unboundedPreceding, -1), into=prior_mean
            ),
        )
        .where(
            (EXACT_STARS_MEAN.count() >= min_reviews)
            & (prior_mean.count() >= min_reviews)
        )
        .where(prior_mean.exceeds(EXACT_STARS_MEAN, by=stars))
        .select(
            "asin",
            "review_month",
            EXACT_STARS_MEAN.count().alias("month_reviews"),
            EXACT_STARS_MEAN.value().alias("month_stars"),
            prior_mean.count().alias("prior_reviews"),
            prior_mean.value().alias("prior_stars"),
        )
    )


def _aggregate_by_period(
    reviews: DataFrame, period: str, time_zone: str | None
) -> DataFrame:
    """Aggregate ratings by period start date, which is faster than formatting a label per review."""
    return aggregate_ratings(
        reviews, F.trunc(review_date(time_zone=time_zone), period).alias("start")
    )
