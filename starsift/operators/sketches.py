"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.periods import review_year
from starsift.functions.reviews import star_class
from starsift.functions.statistics import SKETCH_BITS
from starsift.functions.text import split_words
from starsift.operators.cleaning import filter_branded_products, with_review_metrics
from starsift.operators.joins import join_salted
from starsift.operators.vocabulary import count_terms
from starsift.workspace import materialize

PERCENTILES = (25, 50, 75, 90, 99)

# The rank error of a quantile is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 500


def estimate_brand_reviewers(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Count reviews and estimate distinct reviewers per brand, by year and for the period ``all``.

    Yearly HyperLogLog sketches are merged for ``all``, so a reviewer active in several years is
    counted once.
    """
    attributed_reviews = reviews.where("reviewer_id IS NOT NULL").withColumns(
        {"year": review_year(), "author": F.xxhash64("reviewer_id")}
    )
    brands = filter_branded_products(products).select("asin", "brand")
    yearly_sketches = (
        join_salted(attributed_reviews.where("year IS NOT NULL"), brands, reviews)
        .groupBy("brand", "year")
        .agg(
            F.count("*").alias("reviews"),
            F.hll_sketch_agg("author", SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        yearly_sketches.withColumn("period", F.explode(F.array("year", F.lit("all"))))
        .groupBy("brand", "period")
        .agg(
            F.sum("reviews").alias("review_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_reviewers"),
        )
    )


def estimate_review_quantiles(
    reviews: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of vote count and review length per star class."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        with_review_metrics(reviews)
        .withColumn("star_class", star_class())
        .unpivot("star_class", ["vote_count", "review_length"], "measure", "value")
        .where("value IS NOT NULL")
        .groupBy("star_class", "measure")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .withColumn(
            "estimates", F.map_from_arrays(F.lit(list(percentiles)), "estimates")
        )
        .select("*", F.explode("estimates").alias("percentile", "estimate"))
        .select("star_class", "measure", "percentile", "value_count", "estimate")
    )


def find_frequent_words(reviews: DataFrame, support: float = 0.002) -> DataFrame:
    """Find the most frequent words in each star class.

    Returns every word with a relative frequency of at least ``support`` in its class, and none
    below half of that. Rare words are pruned per batch, which underestimates a frequency by at most
    ``support / 4``, so a threshold of ``0.75 * support`` satisfies both bounds.
    """
    classified = reviews.withColumn("star_class", star_class())
    term_counts = materialize(
        count_terms(
            classified,
            "star_class",
            "review_text",
            split_words,
            per_text=False,
            min_share=support / 4,
        )
    )
    # At most three rows, one per star class.
    class_totals = term_counts.where("term IS NULL").selectExpr(
        "star_class", "count AS total_words"
    )
    return (
        term_counts.where("term IS NOT NULL")
        .toDF("star_class", "word", "approx_count")
        .join(F.broadcast(class_totals), "star_class")
        .where(F.col("approx_count") >= 0.75 * support * F.col("total_words"))
    )
