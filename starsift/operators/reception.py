"""Compare review sentiment with prices, star ratings and recommendations.

Reviews join to the other datasets only on the product key. Both sides are pre-aggregated per
product and their counts multiplied, which avoids a row-level many-to-many join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName
from starsift.functions.means import Mean
from starsift.functions.reviews import star_class
from starsift.operators.cleaning import explode_recommendations
from starsift.operators.totals import aggregate_ratings


def price_tier_ratings(totals: DataFrame, cleaned_products: DataFrame) -> DataFrame:
    """Compute the mean rating per price tier over all (scored review, priced listing) pairs.

    ``totals`` is the output of ``aggregate_ratings`` on scored reviews, using ``FLOAT_STARS_MEAN``.
    """
    tier_counts = (
        cleaned_products.where("strict_price IS NOT NULL")
        .groupBy("asin", "price_tier")
        .agg(F.count("*").alias("listings"))
    )
    avg_rating = F.expr(
        "sum(stars_sum * listings) / sum(stars_count * listings) AS avg_rating"
    )
    return totals.join(tier_counts, "asin").groupBy("price_tier").agg(avg_rating)


def sentiment_totals(
    labelled: DataFrame, *by: ColumnOrName, stars: Mean | None = None
) -> DataFrame:
    """Aggregate labelled reviews into additive totals, grouped by product and ``by``.

    If ``stars`` is given, the ``aggregate_ratings`` columns are computed in the same pass.
    """
    aggregates = [
        F.sum("sentiment_index").alias("sentiment"),
        F.sum("vote_count").cast("double").alias("votes"),
        F.count("vote_count").alias("with_votes"),
    ]
    if stars is not None:
        return aggregate_ratings(labelled, *by, stars=stars, also=aggregates)
    grouped = labelled.where("asin IS NOT NULL").groupBy("asin", *by)
    return grouped.agg(F.count("*").alias("reviews"), *aggregates)


def answer_totals(answers: DataFrame) -> DataFrame:
    """Count the non-null answers from ``explode_recommendations`` by product and answer."""
    non_null_answers = answers.where("do_recommend IS NOT NULL")
    return non_null_answers.groupBy("asin", "do_recommend").agg(
        F.count("*").alias("answers")
    )


def sentiment_by_answer(sentiments: DataFrame, answer_counts: DataFrame) -> DataFrame:
    """Compute mean sentiment and votes per answer over all (answer, review) pairs.

    The inputs are the outputs of ``sentiment_totals`` and ``answer_totals``.
    """
    return build_answer_report(pair_totals(sentiments, answer_counts))


def pair_totals(sentiments: DataFrame, answer_counts: DataFrame) -> DataFrame:
    """Compute the additive totals used by ``sentiment_by_answer``."""
    grouped = answer_counts.join(sentiments, "asin").groupBy(
        F.col("do_recommend").alias("recommendation")
    )
    return grouped.agg(
        F.expr("sum(answers * reviews) AS count"),
        F.expr("sum(double(answers) * sentiment) AS sentiment"),
        F.expr("sum(answers * votes) AS votes"),
        F.expr("sum(answers * with_votes) AS with_votes"),
    )


def build_answer_report(totals: DataFrame) -> DataFrame:
    """Compute mean sentiment and votes from the output of ``pair_totals``."""
    mean_exprs = [
        "sentiment / count AS avg_sentiment",
        "try_divide(votes, with_votes) AS avg_votes",
    ]
    return totals.selectExpr("recommendation", *mean_exprs, "count")


def product_reception(labelled: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Compute each product's share of positive reviews and its recommendation rate."""
    review_stats = labelled.groupBy("asin").agg(
        F.count("*").alias("review_count"),
        F.expr("avg(int(predicted_sentiment = 'positive')) AS positive_share"),
    )
    answer_stats = (
        explode_recommendations(recommendations, normalize=True)
        .where("do_recommend IS NOT NULL")
        .groupBy("asin")
        .agg(
            F.count("*").alias("answer_count"),
            F.expr("avg(int(do_recommend)) AS recommend_share"),
        )
    )
    return review_stats.join(answer_stats, "asin").select(
        "asin", "review_count", "answer_count", "positive_share", "recommend_share"
    )


def build_confusion_matrix(labelled: DataFrame) -> DataFrame:
    """Build the confusion matrix of star class against predicted sentiment."""
    grouped = labelled.groupBy(star_class().alias("star_class"), "predicted_sentiment")
    counts = grouped.agg(F.count("*").alias("review_count"))
    class_size = F.sum("review_count").over(Window.partitionBy("star_class"))
    return counts.withColumn("share_of_class", F.col("review_count") / class_size)
