"""Tests for scoring and model training, using held-out accuracy or a direct reference solution."""

import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.operators import adjustment
from starsift.operators.complaints import extract_complaint_topics
from starsift.operators.forecasting import forecast_categories
from starsift.operators.scoring import SentimentModel
from starsift.operators.segments import cluster_brands
from starsift.plans import brands, categories, models, products, sentiment, words
from starsift.plans.brands_sql import BRAND_POSITIONS
from starsift.plans.categories_sql import CATEGORY_MONTH_COUNTS
from starsift.sources.store import TableStore
from starsift.sources.tables import SourceTables
from tests import by_hand
from tests.awkward import NEW_YEAR_2023
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_dataframe,
    read_table,
    run_sql,
    source,
    to_tuples,
    write_tables,
)


def is_before_cutoff(review: dict) -> bool:
    return (
        review["unix_review_time"] is not None
        and review["unix_review_time"] < NEW_YEAR_2023
    )


def has_rating_between(review: dict, low: int = 1, high: int = 5) -> bool:
    return review["overall"] is not None and low <= review["overall"] <= high


def test_model_too_large_to_broadcast_gives_same_labels(spark, data_dir):
    tables = SourceTables(spark, data_dir)
    reviews_df = tables.reviews.select("review_id", "review_text")
    joined_df = SentimentModel(tables.lexicon, broadcast_features=3).label(reviews_df)
    assert_same_rows(joined_df, SentimentModel(tables.lexicon).label(reviews_df))


@pytest.mark.parametrize(
    ("weight_type", "weights", "expected"),
    [
        ("double", {"a": 0.25, "b": -0.5, "c": None}, (2, -0.25, "negative")),
        ("int", {"a": 1, "x" * 300: -2}, (2, -1, "negative")),
        ("bigint", {"a": 2**62, "b": 2**62}, (2, 2**63 - 1, "positive")),
        ("bigint", {}, (0, None, "Unknown")),
    ],
)
def test_model_accepts_arbitrary_weight_tables(spark, weight_type, weights, expected):
    model = SentimentModel(
        create_dataframe(
            spark, f"feature string, weight {weight_type}", weights.items()
        )
    )
    labelled_df = model.label(
        create_dataframe(spark, "body string", [("a b b c " + "x" * 300,)]), "body"
    )
    assert to_tuples(
        labelled_df.select("matched_features", "score", "predicted_sentiment")
    ) == [expected]


def test_long_text_is_scored_without_truncation(spark):
    model = SentimentModel(
        source(spark, "sentiment_lexicon", [{"feature": "not_good", "weight": -1}])
    )
    reviews_df = source(spark, "reviews", [{"review_text": "not " * 200_001 + "good"}])
    assert model.label(reviews_df).first().predicted_sentiment == "negative"


def test_stored_model_overrides_lexicon(spark, awkward_dir, tmp_path):
    fitted_df = models.fit_sentiment_model(spark, awkward_dir, str(tmp_path))
    weights = {row.feature: row.weight for row in fitted_df.collect()}
    stored_df = TableStore(spark, str(tmp_path)).read(models.MODEL_TABLE)
    expected = [
        (
            review["review_id"],
            len(matched),
            sum(map(weights.get, matched)) if matched else None,
        )
        for review in read_table(awkward_dir, "reviews")
        for matched in [by_hand.features(review["review_text"]) & set(weights)]
    ]
    scored_df = sentiment.score_review_text(spark, awkward_dir, stored_df)
    assert_same_rows(scored_df.drop("predicted_sentiment"), expected)


def test_held_out_sentiment_meets_balanced_accuracy_threshold(spark, sample_dir):
    held_out = [
        review
        for review in read_table(sample_dir, "reviews")
        if not is_before_cutoff(review)
    ]
    predictions = dict(to_tuples(models.predict_sentiment(spark, sample_dir)))

    def compute_recall(label: str, low: int, high: int) -> float:
        class_reviews = [
            r
            for r in held_out
            if has_rating_between(r, low, high) and r["review_text"] is not None
        ]
        return np.mean(
            [predictions[review["review_id"]] == label for review in class_reviews]
        )

    assert set(predictions) == {review["review_id"] for review in held_out}
    assert (
        compute_recall("negative", 1, 2) + compute_recall("positive", 4, 5)
    ) / 2 >= 0.80
    empty_reviews = [
        review for review in held_out if not by_hand.words(review["review_text"])
    ]
    assert {predictions[review["review_id"]] for review in empty_reviews} == {"Unknown"}


def test_prediction_uses_discriminative_feature_regardless_of_rank(spark, tmp_path):
    common_text = " ".join(f"word{index}" for index in range(250))
    train_rows = [(common_text, 5)] * 60 + [("", 1)] * 20 + [("dud", 1)] * 10
    reviews = [
        {"review_text": text, "overall": stars, "unix_review_time": 0}
        for text, stars in train_rows
    ]
    data_dir = write_tables(tmp_path, reviews=[{"review_text": "A dud"}, *reviews])
    assert (
        models.fit_sentiment_model(spark, data_dir).where("feature = 'dud'").isEmpty()
    )
    assert to_tuples(models.predict_sentiment(spark, data_dir)) == [(1, "negative")]


def test_predicted_stars_beat_mean_baseline(spark, sample_dir):
    reviews = read_table(sample_dir, "reviews")
    train_stars = [
        review["overall"]
        for review in reviews
        if is_before_cutoff(review) and has_rating_between(review)
    ]
    rows = [
        row.asDict()
        for row in models.predict_stars_from_text(spark, sample_dir).collect()
    ]
    actual, predicted = np.array(
        [(r["overall"], r["predicted_stars"]) for r in rows if has_rating_between(r)]
    ).T

    assert len(rows) == len(reviews) - len(train_stars)
    assert all(1 <= row["predicted_stars"] <= 5 for row in rows)
    assert np.linalg.norm(actual - predicted) <= 0.85 * np.linalg.norm(
        actual - np.mean(train_stars)
    )


@pytest.mark.parametrize(
    "job", [models.predict_sentiment, models.predict_stars_from_text]
)
def test_held_out_ratings_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, job
):
    reviews = read_table(awkward_dir, "reviews")
    modified_dir = write_tables(
        tmp_path,
        reviews=[r if is_before_cutoff(r) else r | {"overall": 1} for r in reviews],
    )
    assert_same_rows(
        job(spark, modified_dir).drop("overall"),
        job(spark, awkward_dir).drop("overall"),
    )


@pytest.mark.parametrize(("past_stars", "expected"), [([], 3.0), ([2.5], 2.5)])
def test_predicts_stars_with_little_or_no_training_data(
    spark, tmp_path, past_stars, expected
):
    train_rows = [{"overall": stars, "unix_review_time": 0} for stars in past_stars]
    data_dir = write_tables(tmp_path, reviews=[{"review_text": "new"}, *train_rows])
    assert to_tuples(models.predict_stars_from_text(spark, data_dir)) == [
        (1, None, expected)
    ]


def test_adjusted_ratings_match_ridge_regression_solution(spark, data_dir):
    clean_reviews = by_hand.clean(read_table(data_dir, "reviews"))
    reviews = [
        review
        for review in clean_reviews
        if has_rating_between(review) and review["reviewer_id"] is not None
    ]
    stars = np.array([review["overall"] for review in reviews])
    effects = sorted(
        {
            (column, review[column])
            for review in reviews
            for column in ("asin", "reviewer_id")
        }
    )
    design = np.array(
        [[review[column] == key for column, key in effects] for review in reviews],
        float,
    )
    normal_matrix = design.T @ design + 5 * np.eye(len(effects))
    solution = stars.mean() + np.linalg.solve(
        normal_matrix, design.T @ (stars - stars.mean())
    )
    expected = [
        (
            key,
            int(indicator.sum()),
            float(indicator @ stars / indicator.sum()),
            float(adjusted),
        )
        for (column, key), indicator, adjusted in zip(effects, design.T, solution)
        if column == "asin"
    ]
    assert_same_rows(
        products.reviewer_adjusted_ratings(spark, data_dir), expected, 1e-7
    )


def test_adjusted_ratings_are_the_same_without_broadcasting(
    spark, awkward_dir, monkeypatch
):
    expected_df = products.reviewer_adjusted_ratings(spark, awkward_dir)
    monkeypatch.setattr(adjustment, "BROADCAST_ENTRIES", 0)
    assert_same_rows(
        products.reviewer_adjusted_ratings(spark, awkward_dir), expected_df
    )


def check_clusters_and_get_unexplained_variance(rows: list[tuple]) -> float:
    """Assert each brand is in its nearest cluster and return the unexplained variance ratio."""
    points = np.array([(math.log(price), stars) for _, price, stars, _ in rows])
    points = (points - points.mean(0)) / np.where(
        np.ptp(points, 0) > 0, points.std(0), 1
    )
    cluster_ids, assignments = np.unique([row[3] for row in rows], return_inverse=True)
    centroids = np.array(
        [points[assignments == index].mean(0) for index in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), assignments]
    assert set(cluster_ids) <= {0, 1, 2, 3} and len(cluster_ids) == min(
        4, len(np.unique(points, axis=0))
    )
    assert (assigned_distances <= distances.min(1) + 0.05).all()
    return (assigned_distances**2).sum() / max((points**2).sum(), 1)


def test_brand_segments_have_low_within_cluster_variance(spark, data_dir):
    segments_df = brands.brand_segments(spark, data_dir)
    assert_matches_sql(segments_df.drop("segment"), data_dir, BRAND_POSITIONS)
    assert check_clusters_and_get_unexplained_variance(to_tuples(segments_df)) <= 0.5


@pytest.mark.parametrize(
    "points",
    [
        [(9.99, 4.1)] * 7,
        [(9.99, 4.1), (9.99, 2.0)] * 3,
        [(10, 4.0)] * 50 + [(10, 4.001), (10, 4.002), (9000, 1.0)],
    ],
)
def test_clustering_handles_few_distinct_points(spark, points):
    rows = [(str(n), *point) for n, point in enumerate(points)]
    segments_df = cluster_brands(
        create_dataframe(
            spark, "brand string, avg_price double, avg_stars double", rows
        )
    )
    assert check_clusters_and_get_unexplained_variance(
        to_tuples(segments_df)
    ) == pytest.approx(0)


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    actual_rows = to_tuples(run_sql(sample_dir, CATEGORY_MONTH_COUNTS))
    counts = Counter({row[:2]: row[2] for row in actual_rows})
    active_categories = {
        category for category, month in counts if month.startswith("2022")
    }
    keys = [
        (category, f"2023-{month:02d}")
        for category in active_categories
        for month in range(1, 13)
    ]
    rows = to_tuples(categories.forecast_category_reviews(spark, sample_dir))

    assert_same_rows([row[:3] for row in rows], [(*key, counts[key]) for key in keys])
    assert all(0 <= forecast < math.inf for *_, forecast in rows)
    error = sum(abs(actual - forecast) for *_, actual, forecast in rows)
    assert error < sum(
        abs(counts[name, m] - counts[name, "2022" + m[4:]]) for name, m in keys
    )


def test_target_year_data_does_not_leak_into_forecast(spark, awkward_dir):
    tables = SourceTables(spark, awkward_dir)
    history_df = tables.reviews.where(F.col("unix_review_time") < NEW_YEAR_2023)
    history_forecast_df, full_forecast_df = (
        forecast_categories(reviews_df, tables.products, 2023).drop("actual_reviews")
        for reviews_df in (history_df, tables.reviews)
    )
    assert_same_rows(history_forecast_df, full_forecast_df)


def test_old_review_affects_forecast(spark):
    def forecast_march(*timestamps: datetime) -> float:
        reviews = [
            {"asin": "A", "unix_review_time": int(ts.timestamp())} for ts in timestamps
        ]
        products_df = source(
            spark, "products", [{"asin": "A", "categories": "[['E']]"}]
        )
        forecast_df = forecast_categories(
            source(spark, "reviews", reviews), products_df, 2023
        )
        return forecast_df.where("review_month = '2023-03'").first().forecast_reviews

    recent_ts = datetime(2022, 6, 15)
    assert (
        forecast_march(recent_ts, datetime(2015, 3, 15))
        > forecast_march(recent_ts)
        == 0
    )


@pytest.mark.parametrize(
    "praise", ["Great", "Great battery, screen, power button and power cable"]
)
def test_extracts_full_topic_phrases_at_any_position(spark, praise):
    # The reviews are synthetic.
    complaints = {
        "Battery died": ("battery", ["died"]),
        "My screen cracked": ("screen", ["cracked"]),
        "The power button broke in the kitchen": ("power button", ["broke"]),
        "It came. This power cable is flimsy": ("power cable", ["flimsy"]),
    }
    rated_texts = [
        *[(text, 1) for text in complaints],
        *[(f"It came. {praise} in the kitchen", 5)],
    ]
    rated_texts += [("Great", 5)] * 3
    reviews = [
        {"asin": "A", "overall": stars, "review_text": text + "!" * index}
        for index, (text, stars) in enumerate(rated_texts * 20)
    ]
    products_df = source(spark, "products", [{"asin": "A", "categories": "[['E']]"}])
    topics_df = extract_complaint_topics(source(spark, "reviews", reviews), products_df)
    assert_same_rows(topics_df.select("topic", "typical_faults"), complaints.values())


def test_complaint_topics_identify_components_and_faults(spark):
    # The reviews are synthetic. Every component also appears in positive reviews.
    templates = [
        (
            "laptop",
            1,
            6,
            "The hinge broke. The hinge broke again, and the screen is grey",
        ),
        ("laptop", 2, 3, "I regret the wobbly hinge"),
        ("laptop", 1, 4, "The battery died but the screen is grey"),
        ("laptop", 1, 2, "The cord broke"),
        ("camera", 1, 5, "The lens is not sharp"),
        ("camera", 5, 15, "The hinge is great. The screen is grey. The lens is sharp"),
        ("laptop", 5, 15, "The battery is great. The cord is great"),
    ]
    reviews = [
        {"asin": asin, "overall": stars, "review_text": text + "!" * index}
        for asin, stars, num_copies, text in templates
        for index in range(num_copies)
    ]
    listings = [
        {"asin": asin, "categories": f"[['{asin}s']]"} for asin in ("laptop", "camera")
    ]
    topics_df = extract_complaint_topics(
        source(spark, "reviews", reviews), source(spark, "products", listings)
    )
    expected = [
        ("laptops", 1, "hinge", 9, 9 / 15, ["broke", "regret", "wobbly"], 1),
        ("laptops", 2, "battery", 4, 4 / 15, ["died"], 10),
        ("cameras", 1, "lens", 5, 1.0, ["not_sharp"], 16),
    ]
    assert_same_rows(topics_df, expected)


def test_example_review_is_negative_and_mentions_topic(spark, sample_dir):
    reviews_by_id = {
        review["review_id"]: review for review in read_table(sample_dir, "reviews")
    }
    topics = words.complaint_topics(spark, sample_dir).collect()
    assert topics
    for row in topics:
        example = reviews_by_id[row.example_review_id]
        assert has_rating_between(example, 1, 2)
        assert set(row.topic.split()) <= set(by_hand.words(example["review_text"]))
        assert (
            0 < row.complaint_share <= 1
            and 1 <= row.position <= 10
            and row.typical_faults
        )
