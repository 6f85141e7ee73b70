"""Tests for job scan counts and dirty data handling in shared scans. All reviews are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from starsift.operators.cleaning import explode_recommendations
from starsift.operators.comparison import diff_tables
from starsift.operators.results import publish_results
from starsift.operators.scoring import SentimentModel
from starsift.plans import results, streams
from starsift.sources.store import TableStore
from starsift.sources.tables import SourceTables
from starsift.streaming.ingest import CLEAN_REVIEWS
from tests.support import (
    assert_same_rows,
    counted,
    failing_writes,
    create_dataframe,
    settings,
    write_tables,
)

REVIEW_COUNT = 200
TEXTS = "asin string, review_text string, stars int"
TEXT_KEY = ["asin", "review_text"]


def write_source_tables(folder, reviews: list[dict]) -> str:
    """Write source tables with one listing and one recommendation per reviewed product."""
    asins = {review["asin"] for review in reviews}
    return write_tables(
        folder,
        reviews=reviews,
        products=[{"asin": asin, "brand": "Acme", "price": "10"} for asin in asins],
        recommendations=[{"asins": asin, "do_recommend": "TRUE"} for asin in asins],
        sentiment_lexicon=[{"feature": "bad", "weight": -1}],
    )


def make_distinct_reviews(num_products: int) -> list[dict]:
    return [
        {
            "asin": f"P{index % num_products}",
            "review_text": f"bad {index}",
            "overall": 1,
        }
        for index in range(REVIEW_COUNT)
    ]


def make_dirty_reviews() -> list[dict]:
    """Return three valid reviews plus duplicates, reused IDs, and null keys, texts and ratings."""
    base_review = {"asin": "A", "review_text": "bad", "helpful": [0, 4]}
    return [
        *[base_review | {"review_id": 2, "overall": 5}] * 40,
        *[base_review | {"review_id": 1, "overall": 1}] * 2,
        base_review | {"review_id": 0, "overall": None},
        {"review_id": 1, "asin": "A", "review_text": "long " * 200, "overall": 3},
        {
            "review_id": 3,
            "asin": "",
            "review_text": "",
            "overall": 5,
            "helpful": [0, 2],
        },
        *[{"review_id": 4, "asin": None, "review_text": "bad", "overall": 2}] * 20,
        *[{"review_id": 5, "asin": "A", "review_text": None, "overall": 2}] * 20,
    ]


@pytest.fixture
def read(spark):
    return spark.sparkContext.accumulator(0)


@pytest.fixture
def stored_texts_read(spark, monkeypatch):
    """Return an accumulator counting rows read from stored tables with a review_text column."""
    rows_read = spark.sparkContext.accumulator(0)
    original_open = TableStore._open

    def open_and_count(*args):
        df = original_open(*args)
        return counted(df, rows_read) if "review_text" in df.columns else df

    monkeypatch.setattr(TableStore, "_open", open_and_count)
    return rows_read


@pytest.mark.parametrize(("products", "passes"), [(100, 2), (2, 3)])
def test_only_skewed_products_require_third_review_scan(
    spark, store, tmp_path, read, products, passes
):
    tables = SourceTables(
        spark, write_source_tables(tmp_path / "input", make_distinct_reviews(products))
    )
    recommendations_df = explode_recommendations(tables.recommendations)
    model = SentimentModel(tables.lexicon)
    publish_results(
        store, counted(tables.reviews, read), tables.products, recommendations_df, model
    )
    assert read.value == passes * REVIEW_COUNT


def test_scored_table_is_scanned_once_for_reports_and_once_for_export(
    spark, tmp_path, stored_texts_read
):
    results.publish_all_results(
        spark, write_source_tables(tmp_path, make_distinct_reviews(100))
    )
    assert stored_texts_read.value == 2 * REVIEW_COUNT


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_single_scan_reports_exclude_duplicates_and_incomplete_rows(
    spark, store, tmp_path, adaptive
):
    data_dir = write_source_tables(tmp_path / "input", make_dirty_reviews())
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        results.publish_all_results(spark, data_dir, store.root.path)
    scored_df = store.read("review_sentiment").select(
        "asin", "review_length", "overall"
    )
    assert_same_rows(scored_df, [("A", 3, 1.0), ("A", 1000, 3.0), ("", 0, 5.0)])
    assert_same_rows(store.read("df_price_rating"), [("Low", 3.0)])
    assert_same_rows(
        store.read("review_length_summary"), [("Long", None, 1), ("Short", 3.0, 2)]
    )
    assert_same_rows(store.read("df_recommend_sentiment"), [("TRUE", 4 / 3, 3.0, 3)])


def test_model_swap_scans_each_scored_table_three_times(
    spark, tmp_path, stored_texts_read
):
    """Each is scanned for reports and export, plus relabelling (old) or label shifts (new)."""
    shifts_df = results.swap_sentiment_model(
        spark, write_source_tables(tmp_path, make_distinct_reviews(100))
    )
    assert_same_rows(shifts_df, [("Acme", "negative", "negative", REVIEW_COUNT, 1.0)])
    assert stored_texts_read.value == 6 * REVIEW_COUNT


@pytest.mark.parametrize(
    ("reviews", "expected", "by_answer"),
    [
        (
            make_dirty_reviews(),
            [
                ("Acme", "negative", "positive", 1, 1.0),
                ("Acme", "Unknown", "Unknown", 2, 4.0),
            ],
            [("TRUE", 2.0, 3.0, 3)],
        ),
        ([], [], []),
    ],
)
def test_model_swap_counts_clean_reviews_once_for_dirty_or_empty_input(
    spark, store, tmp_path, reviews, expected, by_answer
):
    data_dir = write_source_tables(tmp_path / "input", reviews)
    output_dir = store.root.path
    results.publish_all_results(spark, data_dir, output_dir)
    recommendations_df = SourceTables(spark, data_dir).recommendations
    weights_df = create_dataframe(spark, "feature string, weight bigint", [("bad", 1)])
    assert_same_rows(
        results.relabel_stored_results(
            spark, output_dir, recommendations_df, weights_df
        ),
        expected,
    )
    assert_same_rows(store.read("df_recommend_sentiment"), by_answer)


def test_diff_scans_old_table_once_if_no_rows_were_removed(spark, read):
    old_df = create_dataframe(spark, TEXTS, [("A", "same", 1), ("A", "changed", 1)])
    new_df = create_dataframe(
        spark, TEXTS, [("A", "same", 1), ("A", "changed", 2), ("A", "added", 3)]
    )
    diff_df = diff_tables(
        counted(old_df, read), new_df, TEXT_KEY, long_texts=["review_text"]
    )
    assert_same_rows(
        diff_df.select("review_text", "change"), [("changed",) * 2, ("added",) * 2]
    )
    assert read.value == 2


@pytest.mark.parametrize(("old_rows", "new_rows"), [(0, 0), (0, 4), (4, 0), (3, 3)])
def test_long_text_diff_handles_null_keys_duplicate_keys_and_empty_tables(
    spark, old_rows, new_rows
):
    keys = [(None, None), ("A", None), (None, ""), ("A", "")]
    old_df = create_dataframe(spark, TEXTS, [(*key, 1) for key in keys[:old_rows] * 2])
    new_df = create_dataframe(
        spark, TEXTS, [(*key, None) for key in keys[::-1][:new_rows] * 2]
    )
    diff_df = diff_tables(old_df, new_df, TEXT_KEY, long_texts=["review_text"])
    assert_same_rows(diff_df, diff_tables(old_df, new_df, TEXT_KEY))


def test_first_stream_batch_is_written_without_cache_or_join(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        TableStore, "append", lambda store, name, df, batch_id: df.explain()
    )
    streams.stream_clean_reviews(
        spark, write_source_tables(tmp_path, make_distinct_reviews(100))
    )
    plan = capsys.readouterr().out
    assert "InMemory" not in plan and "Join" not in plan
    assert plan.count("Scan ") == plan.count("Exchange ") == 1


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize("starts_empty", [False, True])
def test_stream_deduplicates_dirty_reviews_across_batches(
    spark, store, tmp_path, adaptive, starts_empty
):
    def ingest_reviews(reviews: list[dict]):
        data_dir = write_tables(tmp_path / "input", reviews=reviews)
        with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
            return streams.stream_clean_reviews(spark, data_dir, store.root.path)

    expected = [("A", "bad", 1, 1.0), ("A", "long " * 200, 1, 3.0), ("", "", 3, 5.0)]
    first_run_df = ingest_reviews([] if starts_empty else make_dirty_reviews())
    assert_same_rows(first_run_df, [] if starts_empty else expected)
    assert len(first_run_df.inputFiles()) == 1
    assert_same_rows(ingest_reviews(make_dirty_reviews()), expected)


def test_stream_writes_exactly_once_after_first_batch_failure(spark, store, tmp_path):
    data_dir = write_source_tables(tmp_path / "input", make_distinct_reviews(100))
    for after_commit in (False, True):
        with failing_writes(CLEAN_REVIEWS, after_commit), pytest.raises(
            StreamingQueryException
        ):
            streams.stream_clean_reviews(spark, data_dir, store.root.path)
    assert (
        streams.stream_clean_reviews(spark, data_dir, store.root.path).count()
        == REVIEW_COUNT
    )
