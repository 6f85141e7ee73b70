"""Tests that incremental merges are idempotent and recover from interruptions."""

from datetime import date, datetime
from pathlib import Path

import pytest

from starsift.operators import merging
from starsift.operators.scoring import SentimentModel
from starsift.plans import increments, results
from starsift.plans.increments_sql import REFRESH_PERIOD_TABLES
from starsift.plans.products_sql import MONTHLY_REVIEWS, YEARLY_REVIEWS
from starsift.sources.tables import SourceTables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    failing_writes,
    source,
    to_tuples,
    write_tables,
)


@pytest.mark.parametrize(
    "job",
    [
        increments.refresh_period_tables,
        increments.merge_scored_reviews,
        increments.upsert_catalogue,
    ],
)
def test_incremental_job_is_idempotent(spark, awkward_dir, store, job):
    first_run_rows = to_tuples(job(spark, awkward_dir, store.root.path))
    snapshots = {name: to_tuples(store.read(name)) for name in store.tables()}
    rerun_df = job(spark, awkward_dir, store.root.path)
    if job is increments.refresh_period_tables:
        assert_same_rows(rerun_df, first_run_rows)
    else:
        assert to_tuples(rerun_df.select("change_type").distinct()) == [("kept",)]
    for name, rows in snapshots.items():
        assert_same_rows(store.read(name), rows)


def test_overlapping_increments_count_each_review_once(spark, awkward_dir, store):
    for cutoff in (date(2023, 1, 5), date(2022, 6, 1)):
        increments.refresh_period_tables(spark, awkward_dir, store.root.path, cutoff)
    assert_matches_sql(store.read("monthly_reviews"), awkward_dir, MONTHLY_REVIEWS)
    assert_matches_sql(store.read("yearly_reviews"), awkward_dir, YEARLY_REVIEWS)


def test_same_day_increments_accumulate_without_double_counting(spark, store, tmp_path):
    def make_reviews(count: int, hour: int) -> list[dict]:
        review = {
            "asin": "A",
            "unix_review_time": 0,
            "loaded_at": datetime(2023, 3, 1, hour),
        }
        return [review] * count

    batches = [
        make_reviews(3, 8),
        make_reviews(2, 17),
        make_reviews(3, 8) + make_reviews(1, 20),
    ]
    counts = []
    for batch_id, reviews in enumerate(batches):
        data_dir = write_tables(
            tmp_path / str(batch_id), reviews=reviews, products=[{"asin": "A"}]
        )
        counts += [
            increments.refresh_period_tables(spark, data_dir, store.root.path)
            .first()
            .num_reviews
        ]
    assert counts == [3, 5, 6]


def test_refresh_reports_correct_changes_after_full_load(spark, awkward_dir, store):
    for _ in range(2):
        results.query_results(spark, awkward_dir, store.root.path)
        merged_df = increments.refresh_period_tables(
            spark, awkward_dir, store.root.path
        )
        assert_matches_sql(merged_df, awkward_dir, REFRESH_PERIOD_TABLES)


def test_merge_reads_only_affected_partitions(spark, store):
    def merge_years(*years: int) -> None:
        timestamps = [datetime(year, 6, 1) for year in years]
        rows = [
            {"asin": "A", "unix_review_time": int(ts.timestamp()), "loaded_at": ts}
            for ts in timestamps
        ]
        products_df = source(spark, "products", [{"asin": "A"}])
        merging.merge_period_totals(store, source(spark, "reviews", rows), products_df)

    merge_years(2020, 2023)
    # Corrupt the 2020 partition files so that the merge fails if it reads any of them.
    corrupt_files = list(Path(store.root.path).glob("*/*/partition=2020*/*.parquet"))
    assert len(corrupt_files) == 4
    for file in corrupt_files:
        file.write_text("spoilt")
    merge_years(2023)
    assert to_tuples(store.read("yearly_reviews", [2023])) == [("A", "2023", 2, None)]


@pytest.mark.parametrize("stopped_at", ["yearly_reviews", merging.PERIOD_TOTALS_TABLE])
def test_rerun_completes_interrupted_period_merge(
    spark, awkward_dir, store, stopped_at
):
    tables = SourceTables(spark, awkward_dir)

    def merge_batch(batch_id: int) -> None:
        reviews_df = tables.reviews.where(f"pmod(review_id, 3) = {batch_id}")
        merging.merge_period_totals(store, reviews_df, tables.products)

    merge_batch(0)
    rows_before_failure = to_tuples(store.read(stopped_at))
    with failing_writes(stopped_at), pytest.raises(InterruptedError):
        merge_batch(1)
    assert_same_rows(store.read(stopped_at), rows_before_failure)
    merge_batch(1)
    merge_batch(2)
    merge_batch(0)
    assert_matches_sql(store.read("monthly_reviews"), awkward_dir, MONTHLY_REVIEWS)
    assert_matches_sql(store.read("yearly_reviews"), awkward_dir, YEARLY_REVIEWS)


def test_upserting_duplicate_review_keeps_label_and_updates_rating(spark, store):
    def upsert_reviews(weight: int, *rows: tuple) -> None:
        model = SentimentModel(
            source(spark, "sentiment_lexicon", [{"feature": "a", "weight": weight}])
        )
        reviews = [
            dict(zip(["review_id", "review_text", "overall"], row), asin="P")
            for row in rows
        ]
        merging.upsert_labelled_reviews(store, source(spark, "reviews", reviews), model)

    upsert_reviews(1, (5, "a repost", 5), (6, "a newer one", 4))
    upsert_reviews(-1, (7, "a repost", 1), (2, "a newer one", 2), (8, "a new text", 3))
    stored_df = store.read(merging.LABELLED_REVIEWS_TABLE).select(
        "review_id", "overall", "predicted_sentiment"
    )
    assert_same_rows(
        stored_df, [(7, 1.0, "positive"), (6, 4.0, "positive"), (8, 3.0, "negative")]
    )


def test_older_listing_does_not_overwrite_newer_listing(spark, store):
    for row_id, loaded_at in enumerate(
        [None, datetime(2023, 5, 1), datetime(2023, 2, 1), None]
    ):
        listing = {"product_row_id": row_id, "asin": "P", "loaded_at": loaded_at}
        merging.upsert_listings(store, source(spark, "products", [listing]))
    assert to_tuples(store.read(merging.CATALOGUE_TABLE).select("product_row_id")) == [
        (1,)
    ]
