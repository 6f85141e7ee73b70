"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.brands import brand_stats
from starsift.operators.comparison import diff_tables
from starsift.operators.joins import join_skewed, apply_bloom_filter
from starsift.operators.scoring import get_branded_reviews, join_brands
from starsift.operators.totals import aggregate_ratings
from starsift.plans import browsing, categories, preparation, products, sentiment, votes
from starsift.sources.deliveries import LandingTable
from starsift.sources.loaders import load_products, load_reviews
from starsift.sources.tables import SourceTables
from tests.support import assert_same_rows, create_dataframe, settings

# Simulate terabyte scale with a few megabytes: nothing can be broadcast or fit in a single task.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan_text: str) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text)


@pytest.fixture
def skewed_reviews(spark):
    """Return reviews where a single product accounts for a third of the rows."""
    return spark.range(60_000, numPartitions=12).selectExpr(
        "id AS review_id",
        "string(IF(id % 3 = 0, 0, id % 5000)) AS asin",
        "md5(string(id)) AS review_text",
    )


def test_brand_join_spreads_hot_key_across_partitions_without_aqe(
    spark, skewed_reviews
):
    listings_df = spark.range(10_000).selectExpr(
        "string(id % 5000) AS asin", "string(id) AS brand"
    )
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        branded_df = join_brands(skewed_reviews, listings_df, skewed_reviews)
        partition_sizes = [
            row["count"]
            for row in branded_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 120_000 and max(partition_sizes) < 3 * 120_000 / 64


@pytest.mark.parametrize(
    ("join", "is_split"),
    [(join_skewed, True), (lambda df, lookup_df, key: df.join(lookup_df, key), False)],
)
def test_skew_join_splits_hot_key_unlike_plain_join(
    spark, plan, skewed_reviews, join, is_split
):
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = join(skewed_reviews, skewed_reviews.groupBy("asin").count(), "asin")
        result_df = joined_df.groupBy("asin").agg(F.max("review_text"), F.sum("count"))
        result_df.toArrow()
    assert ("skew=true" in plan(result_df)) == is_split


@pytest.mark.parametrize(
    "job",
    [
        sentiment.predicted_sentiment_report,
        sentiment.sentiment_star_agreement,
        sentiment.product_reception,
        preparation.reconcile_result_totals,
        categories.category_price_ratings,
        products.rating_drop_alerts,
        votes.star_rating_analysis,
        votes.vote_regression,
        browsing.approx_column_facets,
    ],
)
def test_reports_scan_review_text_once_and_never_shuffle_it(
    spark, sample_dir, plan, job
):
    plan_text = plan(job(spark, sample_dir))
    assert len(re.findall(r"ReadSchema: .*review_text", plan_text)) == 1
    assert plan_text.count(") ArrowEvalPython") <= 1
    assert get_shuffled_columns(plan_text) and "review_text" not in "".join(
        get_shuffled_columns(plan_text)
    )
    assert not re.search("BatchEvalPython|CartesianProduct|NestedLoopJoin", plan_text)


def test_scores_only_clean_reviews_and_shuffles_text_once(
    spark, sample_dir, plan, monkeypatch
):
    monkeypatch.setattr("starsift.operators.scoring.materialize_table", lambda df: df)
    with settings(spark, LARGE_SCALE_CONF):
        plan_text = plan(
            sentiment.build_scored_reviews(SourceTables(spark, sample_dir))
        )
    assert (
        sum("review_text" in columns for columns in get_shuffled_columns(plan_text))
        == 1
    )
    assert (
        plan_text.index("ArrowEvalPython")
        < plan_text.index("Join")
        < plan_text.index("WindowGroupLimit")
    )


def test_deduplication_and_brand_join_share_one_shuffle(spark, plan, skewed_reviews):
    reviews_df = skewed_reviews.selectExpr(
        "*", "5D AS overall", "array(1L, 2L) AS helpful"
    )
    listings_df = spark.range(5000).selectExpr(
        "string(id) AS asin", "string(id % 7) AS brand"
    )
    with settings(spark, LARGE_SCALE_CONF):
        plan_text = plan(get_branded_reviews(reviews_df, listings_df))
    assert (
        sum("review_id" in columns for columns in get_shuffled_columns(plan_text)) == 1
    )


def test_shuffles_only_preferred_row_of_heavily_duplicated_review(
    spark, skewed_reviews, monkeypatch
):
    # Disable post-shuffle deduplication so the result shows which rows entered the shuffle.
    monkeypatch.setattr("starsift.operators.scoring.keep_first", lambda df, *_: df)
    reviews_df = skewed_reviews.selectExpr(
        "*", "5D AS overall", "array(1L, 2L) AS helpful"
    )
    reviews_df = reviews_df.withColumn(
        "review_text", F.expr("IF(asin = '0', 'Great', review_text)")
    )
    listings_df = create_dataframe(spark, "asin string, brand string", [("0", "Acme")])
    branded_df = get_branded_reviews(reviews_df, listings_df, [F.desc("review_id")])
    assert_same_rows(branded_df.select("review_id"), [(59_997,)])


def test_long_keys_are_compared_by_hash_and_stored_in_full(spark, plan, monkeypatch):
    schema = "asin string, review_text string, stars int"
    key = ["asin", "review_text"]
    key_values = [
        (asin, text)
        for asin in (None, "A", "B")
        for text in (None, "", "é" * 999, "a", "a ")
    ]
    old_df = create_dataframe(spark, schema, [(*row, 0) for row in key_values[:11]])
    new_df = create_dataframe(
        spark, schema, [(*row, i % 2) for i, row in enumerate(key_values[4:])]
    )
    shuffled_columns = []
    monkeypatch.setattr(
        "starsift.operators.comparison.materialize_table",
        lambda df: shuffled_columns.extend(get_shuffled_columns(plan(df))) or df,
    )
    changes_df = diff_tables(old_df, new_df, key, long_texts=["review_text"])
    assert (
        changes_df.count() == 11
        and changes_df.dtypes == diff_tables(old_df, new_df, key).dtypes
    )
    assert_same_rows(changes_df, diff_tables(old_df, new_df, key))
    assert len(shuffled_columns) == 2 and "in_full" not in "".join(shuffled_columns)


@pytest.mark.parametrize(("words", "most"), [(2**20, 2_000), (4, 60_000)])
def test_bloom_filter_has_no_false_negatives(skewed_reviews, monkeypatch, words, most):
    monkeypatch.setattr("starsift.operators.joins.MAX_FILTER_WORDS", words)
    lookup_df = skewed_reviews.where("review_id % 60 = 0")
    filtered_df = apply_bloom_filter(skewed_reviews, lookup_df, "review_text")
    assert_same_rows(filtered_df.where("review_id % 60 = 0"), lookup_df)
    assert filtered_df.count() <= most


def test_raw_files_are_parsed_without_a_shuffle(spark, sample_dir, plan):
    landing_table = LandingTable(SourceTables(spark, sample_dir).source_files)
    assert "Exchange" not in plan(load_reviews(landing_table)) + plan(
        load_products(landing_table)
    )


def test_scoring_needs_no_shuffle(spark, sample_dir, plan):
    plan_text = plan(sentiment.score_review_text(spark, sample_dir))
    assert (
        "Exchange" not in plan_text
        and "struct<review_id:bigint,review_text:string>" in plan_text
    )


def test_partial_deduplication_runs_before_shuffle(spark, sample_dir, plan):
    assert "row_number(), 1, Partial" in plan(
        preparation.clean_reviews(spark, sample_dir)
    )


def test_brand_stats_read_two_review_columns_and_shuffle_only_aggregates(
    spark, sample_dir, plan
):
    tables = SourceTables(spark, sample_dir)
    with settings(spark, LARGE_SCALE_CONF):
        plan_text = plan(
            brand_stats(aggregate_ratings(tables.reviews), tables.products)
        )
    assert "ReadSchema: struct<asin:string,overall:double>" in plan_text
    assert "Not(EqualTo(brand,Unknown))" in plan_text
    assert "overall" not in "".join(get_shuffled_columns(plan_text))


def test_json_lines_are_parsed_once_when_filtered(spark, sample_dir, plan):
    reviews_df = load_reviews(
        LandingTable(SourceTables(spark, sample_dir).source_files, "reviews")
    )
    plan_text = plan(reviews_df.where("corrupt_record IS NULL AND overall > 3"))
    assert (
        plan_text.count("from_json(") == 1 and "EqualTo(dataset,reviews)" in plan_text
    )
