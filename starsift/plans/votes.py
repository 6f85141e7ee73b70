"""Jobs that analyse review votes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators import sketches, votes
from starsift.operators.cleaning import with_review_metrics
from starsift.operators.scoring import get_reviews_with_metrics, join_brands_to_totals
from starsift.sources.deliveries import LandingFolder
from starsift.sources.loaders import load_reviews
from starsift.sources.store import TableStore
from starsift.sources.tables import SourceTables


def build_length_report(tables: SourceTables) -> DataFrame:
    """Build a lazily evaluated summary of long and short scored reviews."""
    totals = votes.aggregate_by_length(get_reviews_with_metrics(tables.reviews), "asin")
    return votes.summarise_length_totals(join_brands_to_totals(totals, tables.products))


def star_rating_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review counts and mean votes per star class.

    Includes the correlation of votes with review length, star rating and star class.
    """
    return votes.build_star_rating_report(SourceTables(spark, data_dir).reviews)


def star_rating_analysis_of_files(spark: SparkSession, path: str) -> DataFrame:
    """Run ``star_rating_analysis`` directly on a JSON Lines file or directory."""
    return votes.build_star_rating_report(
        load_reviews(LandingFolder(spark, path, "reviews"))
    )


def review_length_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a comparison of mean votes for long and short reviews."""
    report = build_length_report(SourceTables(spark, data_dir))
    return TableStore(spark, output_dir).publish("review_length_summary", report)


def votes_by_length_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise votes on cleaned reviews by length decile, from shortest to longest."""
    return votes.votes_by_length_decile(SourceTables(spark, data_dir).reviews)


def vote_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate votes with length and rating, using Pearson and Spearman (robust to outliers)."""
    return votes.compute_rank_correlations(SourceTables(spark, data_dir).reviews)


def vote_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple regression of votes on review length, star rating and sentiment."""
    return votes.vote_regression(SourceTables(spark, data_dir).reviews)


def approx_review_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vote and length percentiles per star class, since outliers dominate the means."""
    return sketches.estimate_review_quantiles(SourceTables(spark, data_dir).reviews)


def even_vote_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square each review's vote count and keep the even results."""
    return (
        with_review_metrics(SourceTables(spark, data_dir).reviews)
        .selectExpr(
            "review_id", "vote_count", "bigint(vote_count) * vote_count AS square"
        )
        .where(F.col("square").bitwiseAND(1) == 0)
    )
