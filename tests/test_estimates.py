"""Test that sketch and sample estimates stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from starsift.operators import sampling, sketches
from starsift.operators.browsing import approx_column_facets
from starsift.operators.scoring import SentimentModel
from starsift.plans import brands, browsing, sentiment, votes, words
from starsift.plans.brands_sql import EXACT_BRAND_AUDIENCES
from starsift.plans.sentiment_sql import EXACT_SENTIMENT_SHARES
from starsift.sources.tables import SourceTables
from tests import by_hand
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_table,
    run_sql,
    source,
    to_tuples,
)


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.fixture
def many_reviews(spark):
    """Return reviews with enough distinct values to make every sketch and sample approximate."""
    return spark.range(200_000).selectExpr(
        "id AS review_id",
        "'A' AS asin",
        "string(id % 150000) AS reviewer_id",
        "concat(IF(id < 60000, 'bad', 'good'), ' often', id % 100, ' seldom', id % 400, ' ', id)"
        " AS review_text",
        "5D AS overall",
        "array(0, id) AS helpful",
        "id % 2 * 40000000 AS unix_review_time",
    )


def test_approx_brand_reviewers(spark, data_dir):
    exact_table = run_sql(data_dir, EXACT_BRAND_AUDIENCES)
    exact_counts = {row[:3]: row[3] for row in to_tuples(exact_table)}
    estimates = to_tuples(brands.approx_brand_reviewers(spark, data_dir))
    assert_same_rows([row[:3] for row in estimates], exact_counts)
    assert all(is_within_tolerance(row[3], exact_counts[row[:3]]) for row in estimates)


def test_approx_column_facets(spark, data_dir):
    facets = browsing.approx_column_facets(spark, data_dir).collect()
    tables = {name: read_table(data_dir, name) for name in ("reviews", "products")}
    assert len(facets) == 10
    for facet in facets:
        values = [row[facet.column_name] for row in tables[facet.source]]
        non_nulls = [repr(value) for value in values if value is not None]
        assert facet.filled_count == len(non_nulls)
        assert is_within_tolerance(facet.approx_distinct, len(set(non_nulls)))
        assert facet.filter_kind == (
            "contains" if len(set(non_nulls)) > 50 else "values"
        )


def test_distinct_counts_when_cardinality_exceeds_sketch_size(spark, many_reviews):
    assert is_within_tolerance(
        approx_column_facets(many_reviews, ["reviewer_id"]).first()[2], 150_000
    )
    products_df = source(spark, "products", [{"asin": "A", "brand": "Acme"}])
    for row in sketches.estimate_brand_reviewers(many_reviews, products_df).collect():
        assert is_within_tolerance(
            row.approx_reviewers, 150_000 if row.period == "all" else 75_000
        )


def test_approx_review_quantiles(spark, data_dir):
    series = defaultdict(list)
    for review in read_table(data_dir, "reviews"):
        if by_hand.votes(review) is not None:
            series[by_hand.star_class(review), "vote_count"].append(
                by_hand.votes(review)
            )
        if review["review_text"] is not None:
            series[by_hand.star_class(review), "review_length"].append(
                len(review["review_text"])
            )
    rows = votes.approx_review_quantiles(spark, data_dir).collect()
    assert {row[:3] for row in rows} == {
        (*key, p) for key in series for p in (25, 50, 75, 90, 99)
    }
    for row in rows:
        values, quantile = series[row[:2]], row.percentile / 100
        assert row.value_count == len(values) and row.estimate in values
        assert (
            sum(value < row.estimate for value in values)
            <= (quantile + 0.005) * len(values) + 1
        )
        assert (
            sum(value <= row.estimate for value in values)
            >= (quantile - 0.005) * len(values) - 1
        )


def test_quantiles_on_large_input(many_reviews):
    for row in (
        sketches.estimate_review_quantiles(many_reviews)
        .where("measure = 'vote_count'")
        .collect()
    ):
        assert row.estimate == pytest.approx(2000 * row.percentile, abs=1000)


def test_approx_frequent_words(spark, data_dir):
    counts_by_class = defaultdict(Counter)
    for review in read_table(data_dir, "reviews"):
        counts_by_class[by_hand.star_class(review)].update(
            by_hand.words(review["review_text"])
        )
    rows = words.approx_frequent_words(spark, data_dir).collect()
    for star_class, exact_counts in counts_by_class.items():
        total = exact_counts.total()
        estimates = {row.word: row for row in rows if row.star_class == star_class}
        assert {
            word for word, count in exact_counts.items() if count >= 0.002 * total
        } <= set(estimates)
        for word, row in estimates.items():
            assert row.total_words == total and exact_counts[word] >= 0.001 * total
            assert abs(row.approx_count - exact_counts[word]) <= 0.001 * total


def test_frequent_words_when_vocabulary_exceeds_sketch_size(many_reviews):
    estimates = {
        row.word: row.approx_count
        for row in sketches.find_frequent_words(many_reviews).collect()
    }
    exact_counts = {"bad": 60_000, "good": 140_000} | {
        f"often{n}": 2000 for n in range(100)
    }
    assert estimates == pytest.approx(exact_counts, abs=800)


def test_sentiment_shares_are_exact_when_every_review_is_labeled(spark, data_dir):
    shares_df = sentiment.approx_sentiment_shares(spark, data_dir)
    assert_matches_sql(shares_df, data_dir, EXACT_SENTIMENT_SHARES)


def test_sentiment_shares_use_deterministic_sample_for_high_volume_years(
    spark, many_reviews
):
    model = SentimentModel(
        source(spark, "sentiment_lexicon", [{"feature": "bad", "weight": -1}])
    )
    shares = to_tuples(sampling.estimate_negative_shares(many_reviews, model))
    assert_same_rows(
        shares, [(year, 100_000, 10_000, 0.3) for year in ("1970", "1971")], 0.02
    )
    assert_same_rows(
        sampling.estimate_negative_shares(many_reviews.repartition(3), model), shares
    )


def test_preview_sample_is_proportional_and_deterministic(spark, data_dir):
    reviews = {
        review["review_id"]: review for review in read_table(data_dir, "reviews")
    }
    stratum_sizes = Counter(
        (by_hand.star_class(r), by_hand.year(r)) for r in reviews.values()
    )
    sample = browsing.stratified_preview_sample(spark, data_dir).collect()

    assert len({row.review_id for row in sample}) == len(sample) == 1000
    for row in sample:
        review = reviews[row.review_id]
        stratum = by_hand.star_class(review), by_hand.year(review)
        assert (row.asin, *row[3:]) == (
            review["asin"],
            *stratum,
            stratum_sizes[stratum],
        )
    sample_counts = Counter(row[3:5] for row in sample)
    assert all(
        abs(sample_counts[key] - 1000 * size / len(reviews)) < 1
        for key, size in stratum_sizes.items()
    )

    repartitioned_df = SourceTables(spark, data_dir).reviews.repartition(5, "asin")
    resampled_df = sampling.stratified_sample(repartitioned_df).select("review_id")
    assert_same_rows(resampled_df, [row[:1] for row in sample])


def test_sample_is_uniformly_distributed(many_reviews):
    sample_df = sampling.stratified_sample(many_reviews).select("review_id")
    quartile_counts = Counter(
        review_id // 50_000 for (review_id,) in to_tuples(sample_df)
    )
    assert quartile_counts.total() == 1000 and all(
        190 < count < 310 for count in quartile_counts.values()
    )


@hypothesis_settings(deadline=None, database=None)
@given(st.integers(0, 1000), st.lists(st.integers(1, 10**12)))
def test_quota_allocation_is_exact_and_proportional(sample_size, stratum_sizes):
    quotas = sampling.allocate_quotas(sample_size, stratum_sizes)
    total = sum(stratum_sizes)
    assert sum(quotas) == min(sample_size, total)
    assert all(
        abs(quota * total - sum(quotas) * size) < total
        for quota, size in zip(quotas, stratum_sizes)
    )
