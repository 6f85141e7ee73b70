"""Product scorecards: a lookup table with one row per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.catalogue import category_entries
from starsift.functions.columns import first_or_default
from starsift.operators.cleaning import get_first_listings


def build_product_scorecards(labelled: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's first listing and category, review statistics and top-voted review.

    ``labelled`` contains clean reviews with vote counts and sentiment labels. Ties on votes are
    broken by lowest review ID, and null vote counts sort last.
    """
    top_review_order = "isnull(vote_count), -bigint(vote_count), review_id"
    review_stats = labelled.groupBy("asin").agg(
        F.count("*").alias("review_count"),
        F.avg("overall").alias("avg_stars"),
        F.expr("avg(int(predicted_sentiment = 'negative')) AS negative_share"),
        F.expr(f"min(struct({top_review_order}, predicted_sentiment)) AS top"),
    )
    scorecards = get_first_listings(products).join(review_stats, "asin", "left")
    return scorecards.select(
        "asin",
        "title",
        "brand",
        first_or_default(category_entries()).alias("first_category"),
        F.zeroifnull("review_count").alias("review_count"),
        "avg_stars",
        "negative_share",
        F.col("top.review_id").alias("top_review_id"),
        F.expr("coalesce(top.predicted_sentiment, 'Unknown') AS top_review_sentiment"),
    )
