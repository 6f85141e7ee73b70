"""Brand performance metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.catalogue import is_known_brand, lenient_price, strict_price
from starsift.functions.means import ExactMean
from starsift.functions.statistics import pearson_correlation, varies
from starsift.operators.cleaning import filter_branded_products, clean_reviews
from starsift.operators.joins import join_skewed
from starsift.operators.scoring import join_brands_to_totals
from starsift.operators.totals import (
    FLOAT_STARS_MEAN,
    EXACT_STARS_MEAN,
    aggregate_ratings,
)
from starsift.workspace import materialize

_MEAN_PRICE = ExactMean("price")


def brand_stats(
    totals: DataFrame, products: DataFrame, *, count_unreviewed: bool = True
) -> DataFrame:
    """Compute the review count, mean rating and review-weighted mean price per known brand.

    ``totals`` is the per-product output of ``aggregate_ratings``. A product's reviews are counted
    once per listing; deduplicate ``products`` with ``get_first_listings`` to count them only once.
    A listing without reviews counts as one unrated review unless ``count_unreviewed`` is false.
    """
    return build_brand_report(
        brand_totals(totals, select_brand_listings(products), count_unreviewed)
    )


def select_brand_listings(products: DataFrame) -> DataFrame:
    return products.where(is_known_brand()).select(
        "asin", "brand", lenient_price().alias("price")
    )


def brand_totals(
    totals: DataFrame, listings: DataFrame, count_unreviewed: bool = True
) -> DataFrame:
    """Compute the additive aggregates for ``brand_stats`` from ``select_brand_listings`` output."""
    return (
        join_skewed(listings, totals, "asin", "left")
        .withColumn("reviews", F.coalesce("reviews", F.lit(int(count_unreviewed))))
        .groupBy("brand")
        .agg(
            F.sum("reviews").alias("review_count"),
            *EXACT_STARS_MEAN.merged(),
            *_MEAN_PRICE.totals("price", weight="reviews"),
        )
    )


def build_brand_report(totals: DataFrame) -> DataFrame:
    """Compute rounded means from the output of ``brand_totals``."""
    return totals.select(
        "brand",
        "review_count",
        EXACT_STARS_MEAN.rounded(1).alias("avg_stars"),
        _MEAN_PRICE.rounded(2).alias("avg_price"),
    )


def price_rating_correlation(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the correlation and slope of mean rating on mean price, weighting brands equally."""
    brand_means = brand_totals(totals, select_brand_listings(products)).select(
        _MEAN_PRICE.value().alias("price"), EXACT_STARS_MEAN.value().alias("stars")
    )
    # Round first so that floating-point error between equal means is not treated as variance.
    price_varies, rating_varies = (
        varies(F.round(name, 10)) for name in ("price", "stars")
    )
    slope = F.try_divide(F.covar_pop("price", "stars"), F.var_pop("price"))
    return brand_means.dropna().agg(
        F.count("*").alias("brand_count"),
        F.when(
            price_varies & rating_varies, pearson_correlation("price", "stars")
        ).alias("correlation"),
        F.when(price_varies, slope).alias("slope"),
    )


def corrected_brand_stats(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute brand metrics, counting each product and each distinct review exactly once."""
    totals = aggregate_ratings(clean_reviews(reviews), stars=FLOAT_STARS_MEAN)
    return (
        filter_branded_products(products)
        .join(totals, "asin", "left")
        .groupBy("brand")
        .agg(
            F.count("*").alias("product_count"),
            F.count("reviews").alias("reviewed_products"),
            F.sum(F.zeroifnull("reviews")).alias("review_count"),
            F.avg(lenient_price()).alias("avg_price"),
            *FLOAT_STARS_MEAN.merged(),
        )
        .select(
            "brand",
            "product_count",
            "reviewed_products",
            "review_count",
            FLOAT_STARS_MEAN.value().alias("avg_stars"),
            "avg_price",
        )
    )


def compute_brand_positioning(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the mean positive price and mean rating per brand, dropping brands missing either."""
    price = strict_price()
    return (
        filter_branded_products(products)
        .join(aggregate_ratings(reviews, stars=FLOAT_STARS_MEAN), "asin", "left")
        .groupBy("brand")
        .agg(
            F.avg(F.when(price > 0, price)).alias("avg_price"),
            *FLOAT_STARS_MEAN.merged(),
        )
        .select("brand", "avg_price", FLOAT_STARS_MEAN.value().alias("avg_stars"))
        .dropna()
    )


def sentiment_mismatch(labelled_reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each brand's sentiment/rating mismatch rate and flag those above the overall rate."""
    metrics = {
        "review_count": "count(*)",
        "positive": "count_if(predicted_sentiment = 'positive')",
        "overrated": "count_if(predicted_sentiment = 'negative' AND overall >= 4)",
        "underrated": "count_if(predicted_sentiment = 'positive' AND overall <= 2)",
    }
    totals = labelled_reviews.groupBy("asin").agg(
        *[F.expr(sql).alias(name) for name, sql in metrics.items()]
    )
    by_brand = join_brands_to_totals(totals, products).groupBy("brand")
    counts = materialize(by_brand.agg(*[F.sum(name).alias(name) for name in metrics]))
    mismatch_count = F.col("overrated") + F.col("underrated")
    review_count = F.col("review_count")
    overall_rate = counts.select(F.sum(mismatch_count) / F.sum(review_count)).scalar()
    return counts.select(
        "brand",
        "review_count",
        (F.col("positive") / review_count).alias("positive_share"),
        "overrated",
        "underrated",
        (mismatch_count / review_count).alias("mismatch_rate"),
        (mismatch_count / review_count > overall_rate).alias("concern"),
    )
