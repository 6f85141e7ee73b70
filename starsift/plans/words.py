"""Jobs that analyse word usage in reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.text import tokens_and_features
from starsift.operators import complaints, sketches
from starsift.sources.tables import SourceTables


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's tokens and sorted negation-aware features for sentiment models."""
    reviews = SourceTables(spark, data_dir).reviews
    return reviews.withColumn("parsed", tokens_and_features("review_text")).select(
        "review_id", "parsed.tokens", F.sort_array("parsed.features").alias("features")
    )


def split_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split review text on single spaces and count the raw tokens, including empty strings."""
    reviews = SourceTables(spark, data_dir).reviews
    tokens = reviews.select(F.explode(F.split("review_text", " ")).alias("word"))
    return tokens.groupBy("word").agg(F.count("*").alias("occurrences"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent words per star class without counting the whole vocabulary."""
    return sketches.find_frequent_words(SourceTables(spark, data_dir).reviews)


def brand_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most overrepresented words in each brand's negative reviews."""
    tables = SourceTables(spark, data_dir)
    return complaints.brand_complaint_terms(tables.reviews, tables.products)


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten complaint topics per category and the faults reported for each."""
    tables = SourceTables(spark, data_dir)
    return complaints.extract_complaint_topics(tables.reviews, tables.products)
