"""Tests for jobs on a small synthetic dataset with hand-computed expected results."""

from datetime import UTC, datetime

import pytest

from tests.support import assert_same_rows, write_tables

# Product A has two brands, D has no brand, and F has no reviews.
LISTINGS = [
    ("A", "Acme", "20", "[['E', 'Sound']]"),
    ("A", "Zed", "30", "[['E']]"),
    ("B", "Acme", "40", "[['E', 'Sound'], ['E']]"),
    ("C", "Bolt", "200", "[['E', 'Video']]"),
    ("D", None, "10", None),
    ("F", "Bolt", "100", "[['Office']]"),
]

# ASIN, text, rating, votes and (year, month). The second row is a duplicate; the last is incomplete.
REVIEWS = [
    ("A", "good", 5, 4, (2022, 1)),
    ("A", "good", 1, 9, (2022, 1)),
    ("B", "bad", 1, 0, (2022, 1)),
    ("B", "bad bad", 2, 2, (2022, 2)),
    ("B", "good but bad", 1, None, (2022, 4)),
    ("C", "meh", 1, 1, (2023, 1)),
    ("C", "so bad", 5, 3, (2023, 1)),
    ("D", "fine", 3, 0, (2022, 1)),
    ("X", "good!", 4, 5, (2022, 1)),
    ("A", None, 3, None, (2022, 3)),
]
RECOMMENDATIONS = [("A, B", "TRUE"), ("B,B", "true"), ("C", "FALSE"), ("A", None)]
WEIGHTS = {"good": 2, "bad": -1}

EXPECTED = {
    # Join fan-out counts A's review four times: two brands times two priced listings.
    "price_tier_ratings": [("Low", (4 * 5 + 1 + 2 + 1) / 7), ("High", 3.0)],
    # The untrimmed ASIN " B" matches no product, and "B,B" counts twice.
    "recommendation_sentiment": [
        ("TRUE", 2.0, 4.0, 2),
        ("true", 2 / 3, 1.0, 6),
        ("FALSE", 1.0, 2.0, 2),
    ],
    "product_reception": [
        ("A", 1, 1, 1.0, 1.0),
        ("B", 3, 2, 1 / 3, 1.0),
        ("C", 2, 1, 0.0, 0.0),
    ],
    "brand_complaint_terms": [("Acme", 1, "bad", 3, 3 * 3 / 4)],
    "brand_sentiment_mismatch": [
        ("Acme", 4, 0.5, 0, 1, 0.25, False),
        ("Zed", 1, 1.0, 0, 0, 0.0, False),
        ("Bolt", 2, 0.0, 1, 0, 0.5, True),
    ],
    "corrected_brand_stats": [
        ("Acme", 2, 2, 4, 2.25, 30.0),
        ("Bolt", 2, 1, 2, 3.0, 150.0),
    ],
    "catalogue_conflicts": [("A", 2, 2, 2, 2, 3, 3)],
    "category_price_ratings": [
        ("E", "Low", 2, 4, 2.25, 2.5),
        ("E", "High", 1, 2, 3.0, 2.5),
        ("Sound", "Low", 2, 4, 2.25, 2.25),
        ("Video", "High", 1, 2, 3.0, 3.0),
    ],
    "category_seasonality": [
        (category, month, *metrics)
        for category, monthly_metrics in {
            "E": [(5, 7.5), (1, 1.5), (1, 1.5), (1, 1.5)] + [(0, 0.0)] * 8,
            "Sound": [(3, 6.0), (1, 2.0), (1, 2.0), (1, 2.0)] + [(0, 0.0)] * 8,
            "Video": [(2, 12.0)] + [(0, 0.0)] * 11,
        }.items()
        for month, metrics in enumerate(monthly_metrics, 1)
    ],
    "category_tree_stats": [
        ("E", 1, 3, 8, 19 / 8),
        ("E > Sound", 2, 2, 6, 13 / 6),
        ("E > Video", 2, 1, 2, 3.0),
        ("Office", 1, 1, 0, None),
    ],
    "top_products_by_category": [
        *[(category, "2022", 1, "A", 3, 0.5, 3.0) for category in ("E", "Sound")],
        *[(category, "2022", 2, "B", 3, 0.5, 4 / 3) for category in ("E", "Sound")],
        *[(category, "2023", 1, "C", 2, 1.0, 3.0) for category in ("E", "Video")],
    ],
    "product_monthly_trend": [
        ("A", "2022-01", 2, 0, 2, 3.0),
        ("A", "2022-03", 1, 0, 3, 3.0),
        ("B", "2022-01", 1, 0, 1, 1.0),
        ("B", "2022-02", 1, 1, 2, 1.5),
        ("B", "2022-04", 1, 0, 3, 1.5),
        ("C", "2023-01", 2, 0, 2, 3.0),
        ("D", "2022-01", 1, 0, 1, 3.0),
    ],
    "product_scorecard": [
        ("A", None, "Acme", "E", 1, 5.0, 0.0, 1, "positive"),
        ("B", None, "Acme", "E", 3, 4 / 3, 2 / 3, 4, "negative"),
        ("C", None, "Bolt", "E", 2, 3.0, 0.5, 7, "negative"),
        ("D", None, None, "Unknown", 1, 3.0, 0.0, 8, "Unknown"),
        ("F", None, "Bolt", "Office", 0, None, None, None, "Unknown"),
    ],
    "reconcile_result_totals": [
        ("incomplete", 1, 0, 2),
        ("duplicate", 1, 0, 2),
        ("not_in_catalogue", 1, 0, 0),
        ("no_brand", 1, 0, 1),
        ("scored", 6, 7, 7),
    ],
    "sentiment_star_agreement": [
        ("Positive", "positive", 2, 2 / 3),
        ("Positive", "negative", 1, 1 / 3),
        ("Neutral", "Unknown", 1, 1.0),
        ("Negative", "negative", 2, 0.5),
        ("Negative", "positive", 1, 0.25),
        ("Negative", "Unknown", 1, 0.25),
    ],
    "votes_by_length_decile": [
        (1, 2, 3, 3, 0.5, 0.5),
        (3, 2, 4, 4, 2.0, 0.5),
        (6, 1, 5, 5, 5.0, 1.0),
        (7, 1, 6, 6, 3.0, 1.0),
        (8, 1, 7, 7, 2.0, 1.0),
        (9, 1, 12, 12, None, 0.0),
    ],
    # Only "good" and "bad" occur at least twice, so all vocabulary limits give the same models.
    # With fold 2 held out, "bad" has a weight of exactly 0, which is classified as positive.
    "cross_validate_sentiment": [
        (vocab_limit, fold, *metrics)
        for vocab_limit in (50, 200, 1000, 5000)
        for fold, metrics in enumerate(
            [
                (1, 0, 1, 1.0),
                (1, 0, 0, 0.0),
                (2, 0, 0, 0.0),
                (2, 1, 1, 0.5),
                (2, 0, 1, 0.5),
            ]
        )
    ],
}


@pytest.fixture(scope="module")
def results(run_jobs, tmp_path_factory):
    reviews = [
        {
            "asin": asin,
            "review_text": text,
            "overall": rating,
            "helpful": [0, votes],
            "unix_review_time": int(datetime(*year_month, 15, tzinfo=UTC).timestamp()),
        }
        for asin, text, rating, votes, year_month in REVIEWS
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("shop"),
        reviews=reviews,
        products=[
            dict(zip(["asin", "brand", "price", "categories"], row)) for row in LISTINGS
        ],
        recommendations=[
            {"asins": asins, "do_recommend": answer}
            for asins, answer in RECOMMENDATIONS
        ],
        sentiment_lexicon=[
            {"feature": term, "weight": weight} for term, weight in WEIGHTS.items()
        ],
    )
    return run_jobs(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_computed_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
