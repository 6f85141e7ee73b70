"""Jobs that train on review star ratings, so no pretrained model is required."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.periods import to_epoch_seconds
from starsift.operators import training
from starsift.operators.scoring import SentimentModel
from starsift.sources.store import TableStore
from starsift.sources.tables import SourceTables

MODEL_TABLE = "sentiment_model"
TRAINING_CUTOFF = date(2023, 1, 1)


def fit_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_limit: int = training.FEATURE_LIMIT,
) -> DataFrame:
    """Fit feature weights on star ratings and save them as a model for scoring."""
    weights = training.fit_weights(SourceTables(spark, data_dir).reviews, feature_limit)
    return TableStore(spark, output_dir).publish(MODEL_TABLE, weights)


def cross_validate_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out accuracy for several model sizes to help tune the feature limit."""
    return training.cross_validate(SourceTables(spark, data_dir).reviews)


def predict_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and store a model on the reviews written before ``cutoff``, and label all others."""
    reviews = SourceTables(spark, data_dir).reviews
    is_before_cutoff = _written_before(cutoff)
    weights = training.fit_weights(reviews.where(is_before_cutoff))
    model = SentimentModel(TableStore(spark, output_dir).publish(MODEL_TABLE, weights))
    return model.label(_exclude_matching(reviews, is_before_cutoff)).select(
        "review_id", "predicted_sentiment"
    )


def predict_stars_from_text(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict star ratings from text for new reviews and those without a valid rating."""
    reviews = SourceTables(spark, data_dir).reviews
    is_train = _written_before(cutoff) & F.col("overall").between(1, 5)
    predicted = training.predict_stars(
        reviews.where(is_train), _exclude_matching(reviews, is_train)
    )
    return predicted.select("review_id", "overall", "predicted_stars")


def _written_before(cutoff: date) -> Column:
    return F.col("unix_review_time") < to_epoch_seconds(cutoff)


def _exclude_matching(df: DataFrame, condition: Column) -> DataFrame:
    return df.where(~condition.eqNullSafe(True))
