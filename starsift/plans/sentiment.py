"""Jobs that label review texts with the supplied model and report on the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import reception, sampling, votes
from starsift.operators.cleaning import explode_recommendations
from starsift.operators.scoring import (
    SentimentModel,
    get_reviews_with_metrics,
    scored_reviews,
    join_brands_to_totals,
    join_brands,
)
from starsift.sources.csv_export import export_csv
from starsift.sources.store import TableStore
from starsift.sources.tables import SourceTables


def labelled_reviews(tables: SourceTables) -> DataFrame:
    """Return the cleaned source reviews with sentiment labels, without materializing them."""
    return get_reviews_with_metrics(tables.reviews, SentimentModel(tables.lexicon))


def build_scored_reviews(tables: SourceTables) -> DataFrame:
    """Build the scored reviews from the source tables, without materializing them."""
    return scored_reviews(
        tables.reviews, tables.products, SentimentModel(tables.lexicon)
    )


def review_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the clean reviews with brand, sentiment, votes and length, as a table and as CSV."""
    store = TableStore(spark, output_dir)
    scored = store.publish(
        "review_sentiment", build_scored_reviews(SourceTables(spark, data_dir))
    )
    export_csv(scored, store.export_folder("review_sentiment"))
    return scored


def score_review_text(
    spark: SparkSession, data_dir: str, weights: DataFrame | None = None
) -> DataFrame:
    """Score and label every raw review using ``weights``, defaulting to the sentiment lexicon."""
    tables = SourceTables(spark, data_dir)
    model = SentimentModel(tables.lexicon if weights is None else weights)
    labelled = model.label(tables.reviews)
    return labelled.select(
        "review_id", "matched_features", "score", "predicted_sentiment"
    )


def predicted_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and mean votes per label, and correlate votes with length, rating and label."""
    tables = SourceTables(spark, data_dir)
    scored = join_brands(labelled_reviews(tables), tables.products, tables.reviews)
    return votes.build_sentiment_report(scored)


def sentiment_star_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of rating-based sentiment against predicted text sentiment."""
    return reception.build_confusion_matrix(
        labelled_reviews(SourceTables(spark, data_dir))
    )


def recommendation_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mean review sentiment and vote count per recommendation answer."""
    tables = SourceTables(spark, data_dir)
    sentiments = reception.sentiment_totals(labelled_reviews(tables))
    answers = reception.answer_totals(explode_recommendations(tables.recommendations))
    report = reception.sentiment_by_answer(
        join_brands_to_totals(sentiments, tables.products), answers
    )
    return TableStore(spark, output_dir).publish("df_recommend_sentiment", report)


def product_reception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report positive review share and recommendation rate to find the best and worst products."""
    tables = SourceTables(spark, data_dir)
    return reception.product_reception(labelled_reviews(tables), tables.recommendations)


def approx_sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's share of negative reviews from a sample to keep scoring cost fixed."""
    tables = SourceTables(spark, data_dir)
    return sampling.estimate_negative_shares(
        tables.reviews, SentimentModel(tables.lexicon)
    )
