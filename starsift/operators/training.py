"""Train a sentiment model using star ratings as labels.

The model is naive Bayes on distinct, negation-aware words with features selected by mutual
information (Narayanan, Arora and Bhatia, arXiv:1305.6143). Training only requires per-feature
counts, so it takes a single pass over the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.reviews import is_complaint, is_positive_rating, review_length
from starsift.functions.text import features, split_features
from starsift.operators.ordering import top_n_per_group
from starsift.operators.scoring import MAX_BROADCAST_FEATURES, SentimentModel
from starsift.operators.vocabulary import count_terms
from starsift.workspace import materialize

# Number of features in the compact model that is stored as a substitute for a supplied model.
FEATURE_LIMIT = 200
MIN_FEATURE_REVIEWS = 2

# G-test critical value at p = 0.001, under the null hypothesis that word and rating are independent.
SIGNIFICANCE_THRESHOLD = 10.83

# Weights are fixed-point log odds (integer millionths), so sums do not depend on summation order.
WEIGHT_SCALE = 1_000_000

# Ratings are fitted on binned text polarity, which is clamped to +/- MAX_POLARITY.
POLARITY_STEP = 0.25
MAX_POLARITY = 20


def fit_weights(
    reviews: DataFrame,
    feature_limit: int | None = None,
    significant: float = SIGNIFICANCE_THRESHOLD,
) -> DataFrame:
    """Fit feature weights on negative (1-2 star) and positive (4-5 star) reviews.

    By default, all features with a G statistic of at least ``significant`` are selected. If
    ``feature_limit`` is set, the most informative are selected instead, regardless of significance.
    """
    scored_features = _score_features(
        materialize(_count_features(_build_training_examples(reviews, folds=1)))
    )
    if feature_limit is None:
        selected = scored_features.where(F.col("g_statistic") >= significant)
    else:
        selected = scored_features.orderBy(*_feature_rank_order()).limit(feature_limit)
    return selected.select("feature", "positive_count", "negative_count", "weight")


def cross_validate(
    reviews: DataFrame,
    feature_limits: Sequence[int] = (50, 200, 1000, 5000),
    folds: int = 5,
) -> DataFrame:
    """Compute held-out accuracy per feature limit and fold.

    Folds are assigned by review length, so duplicates share a fold. Each fold's training counts are
    summed from the other folds, and smaller models use the top-ranked features of larger ones. Two
    passes over the texts are therefore enough to train and evaluate every model.
    """
    examples = _build_training_examples(reviews, folds)
    other_folds = F.array_remove(F.lit(list(range(folds))), F.col("fold"))
    training_counts = materialize(
        _count_features(examples)
        .withColumn("fold", F.explode(other_folds))
        .groupBy("fold", "feature")
        .agg(
            *[F.sum(name).alias(name) for name in ("positive_count", "negative_count")]
        )
    )
    models = top_n_per_group(
        _score_features(training_counts),
        ["fold"],
        _feature_rank_order(),
        max(feature_limits),
    )
    models = models.select("fold", "feature", "position", "weight")
    if folds * max(feature_limits) <= MAX_BROADCAST_FEATURES:
        models = F.broadcast(models)

    scores = [
        F.expr(f"sum(IF(position <= {limit}, weight, NULL))")
        for limit in feature_limits
    ]
    predictions = (
        examples.withColumn("feature", F.explode_outer(features("review_text")))
        .join(models, ["fold", "feature"], "left")
        .groupBy("review_id", "fold", "positive")
        .agg(
            F.map_from_arrays(F.lit(list(feature_limits)), F.array(*scores)).alias(
                "scores"
            )
        )
        .select("fold", "positive", F.explode("scores").alias("feature_limit", "score"))
    )
    return (
        predictions.groupBy("feature_limit", "fold")
        .agg(
            F.count("*").alias("tested"),
            F.expr("count_if(score IS NULL) AS unknown_count"),
            F.expr("count_if((score >= 0) = positive) AS correct"),
        )
        .withColumn("accuracy", F.expr("correct / tested"))
    )


def predict_stars(training_reviews: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``predicted_stars`` (1 to 5) using a model fitted on the text of ``training_reviews``.

    A sentiment model scores each text's polarity, and isotonic regression maps it to a rating.
    """
    training_reviews = training_reviews.where("overall BETWEEN 1 AND 5")
    sentiment_model = SentimentModel(fit_weights(training_reviews))
    polarity_bins = materialize(
        sentiment_model.score(training_reviews)
        .groupBy(
            (F.rint(_polarity_score() / POLARITY_STEP) * POLARITY_STEP).alias("tone")
        )
        .agg(F.avg("overall").alias("stars"), F.count("*").alias("reviews"))
    )
    if polarity_bins.isEmpty():
        return reviews.withColumn("predicted_stars", F.lit(3.0))
    isotonic_model = IsotonicRegression(
        featuresCol="tone",
        labelCol="stars",
        weightCol="reviews",
        predictionCol="predicted_stars",
    ).fit(polarity_bins)
    predictions = isotonic_model.transform(
        sentiment_model.score(reviews).withColumn("tone", _polarity_score())
    )
    stars = _clamp(F.col("predicted_stars"), 1, 5)
    return predictions.select(*reviews.columns, stars.alias("predicted_stars"))


def _polarity_score() -> Column:
    """Return the log-odds score, damped for long texts because their words are not independent."""
    polarity = F.col("score") / WEIGHT_SCALE / F.sqrt(F.col("matched_features") + 1)
    return _clamp(F.zeroifnull(polarity), -MAX_POLARITY, MAX_POLARITY)


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _build_training_examples(reviews: DataFrame, folds: int) -> DataFrame:
    eligible = reviews.where(
        F.col("review_text").isNotNull() & (is_positive_rating() | is_complaint())
    )
    return eligible.withColumns(
        {"positive": is_positive_rating(), "fold": review_length() % folds}
    )


def _count_features(examples: DataFrame) -> DataFrame:
    """Count reviews containing each feature by fold and class; the null feature holds the totals."""
    keyed = examples.withColumn("cell", F.expr("2 * fold + int(positive)"))
    return (
        count_terms(keyed, "cell", "review_text", split_features)
        .groupBy(F.expr("int(cell div 2) AS fold"), F.col("term").alias("feature"))
        .agg(
            F.expr("sum(IF(cell % 2 = 1, count, 0)) AS positive_count"),
            F.expr("sum(IF(cell % 2 = 0, count, 0)) AS negative_count"),
        )
    )


def _score_features(counts: DataFrame) -> DataFrame:
    """Add each eligible feature's ``weight`` and its mutual ``information`` with the class."""
    # One row per fold.
    class_sizes = counts.where("feature IS NULL").selectExpr(
        "fold", "positive_count AS positives", "negative_count AS negatives"
    )
    counts = counts.join(F.broadcast(class_sizes), "fold")
    total = "double(positives + negatives)"
    num_present = "double(positive_count + negative_count)"
    num_absent = f"({total} - {num_present})"
    contingency_cells = [
        ("positive_count", num_present, "positives"),
        ("negative_count", num_present, "negatives"),
        ("(positives - positive_count)", num_absent, "positives"),
        ("(negatives - negative_count)", num_absent, "negatives"),
    ]
    mutual_information = " + ".join(
        f"IF({cell} > 0, {cell} / {total} * ln({cell} * {total} / ({feature_total} * {class_total})), 0)"
        for cell, feature_total, class_total in contingency_cells
    )
    log_odds = "ln((positive_count + 1) / (positives + 2)) - ln((negative_count + 1) / (negatives + 2))"
    return counts.where(
        f"feature IS NOT NULL AND {num_present} >= {MIN_FEATURE_REVIEWS}"
    ).selectExpr(
        "*",
        f"round({mutual_information}, 9) AS information",
        f"2 * {total} * ({mutual_information}) AS g_statistic",
        f"bigint(round({WEIGHT_SCALE} * ({log_odds}))) AS weight",
    )


def _feature_rank_order() -> list[Column]:
    return [F.desc("information"), F.asc("feature")]
