"""Tests that streaming matches batch results regardless of micro-batch boundaries or restarts."""

import os
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.errors import StreamingQueryException

from starsift.plans import streams, streams_sql
from starsift.sources.tables import SourceTables
from starsift.streaming import ingest, reports
from starsift.streaming.runner import STATE_SETTINGS
from tests import awkward, by_hand
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    failing_writes,
    read_table,
    to_tuples,
    write_tables,
)


def check_file_report(report_df, data_dir: str) -> None:
    files = read_table(data_dir, "source_files")
    line_ratings = defaultdict(list)
    for row in by_hand.parse_review_rows(files):
        line_ratings[row[0], row[-1] is None].append(row[5])

    def summarize_file(name: str) -> tuple:
        ratings = [value for value in line_ratings[name, True] if value is not None]
        avg_rating = fmean(ratings) if ratings else None
        return (
            name,
            len(line_ratings[name, True]),
            len(line_ratings[name, False]),
            avg_rating,
        )

    names = [file["file_name"] for file in files if file["dataset"] == "reviews"]
    assert_same_rows(
        report_df, [summarize_file(name) for name in names if name.endswith(".json")]
    )


def check_clean_reviews(clean_df, data_dir: str) -> None:
    complete = filter(by_hand.is_complete, read_table(data_dir, "reviews"))
    candidates = {
        (r["asin"], r["review_text"], r["review_id"], r["overall"]) for r in complete
    }
    rows = to_tuples(clean_df)
    assert set(rows) <= candidates
    assert_same_rows([row[:2] for row in rows], {row[:2] for row in candidates})


def check_stream_result(job, result_df, data_dir: str) -> None:
    if job is streams.stream_review_files:
        check_file_report(result_df, data_dir)
    elif job is streams.stream_clean_reviews:
        check_clean_reviews(result_df, data_dir)
    else:
        assert_matches_sql(
            result_df, data_dir, getattr(streams_sql, job.__name__.upper())
        )


@pytest.mark.parametrize(
    "job", [streams.stream_review_files, streams.stream_clean_reviews]
)
def test_single_micro_batch_matches_reference(spark, sample_dir, job):
    check_stream_result(job, job(spark, sample_dir), sample_dir)


@pytest.mark.parametrize(
    ("job", "stopped_at"),
    [
        (streams.stream_review_files, ingest.QUARANTINE),
        (streams.stream_clean_reviews, ingest.CLEAN_REVIEWS),
        (streams.stream_score_reviews, ingest.SCORED_REVIEWS),
        (streams.stream_monthly_reviews, reports.MONTHLY_REVIEWS),
        (streams.stream_brand_stats, reports.PRODUCT_TOTALS),
        (streams.stream_recommendation_sentiment, reports.SENTIMENT_TOTALS),
        (streams.stream_negative_bursts, reports.NEGATIVE_BURSTS),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(spark, tmp_path, job, stopped_at):
    """Fail the second micro-batch before its write commits, then just after the commit on retry."""
    tables = awkward.tables()
    output_dir = str(tmp_path / "output")
    streamed = {
        name: tables.pop(name)
        for name in ("reviews", "recommendations", "source_files")
    }
    batches = [
        {name: rows[start::2] for name, rows in streamed.items()} for start in (1, 0)
    ]

    data_dir = write_tables(tmp_path / "input", **tables, **batches[0])
    assert len(job(spark, data_dir, output_dir).inputFiles()) <= 3
    write_tables(tmp_path / "input", **batches[1])
    for after_commit in (False, True):
        with failing_writes(stopped_at, after_commit), pytest.raises(
            StreamingQueryException
        ):
            job(spark, data_dir, output_dir)
    check_stream_result(job, job(spark, data_dir, output_dir), data_dir)


def test_late_reviews_retract_and_retrigger_alert(spark, tmp_path):
    def ingest_and_get_alerts(*ratings: int) -> list[tuple]:
        reviews = [
            {"asin": "A", "overall": rating, "unix_review_time": 0}
            for rating in ratings
        ]
        data_dir = write_tables(tmp_path / "input", reviews=reviews)
        alerts_df = streams.stream_negative_bursts(
            spark, data_dir, str(tmp_path / "output")
        )
        return to_tuples(alerts_df.select("review_count", "negative_count"))

    assert ingest_and_get_alerts(1, 2, 1) == [(3, 3)] * 7
    assert ingest_and_get_alerts(5, 5, 5, None) == []
    assert ingest_and_get_alerts(2) == [(8, 4)] * 7


def test_ingests_backfilled_file_with_old_modification_time(spark, tmp_path):
    for text, age_in_days in [("recent", 0), ("backfill", 30)]:
        review = {"asin": "A", "review_text": text, "overall": 5}
        data_dir = write_tables(tmp_path / "input", reviews=[review])
        latest_file = max((tmp_path / "input" / "reviews.parquet").iterdir())
        os.utime(
            latest_file, (0, latest_file.stat().st_mtime - age_in_days * awkward.DAY)
        )
        clean_df = streams.stream_clean_reviews(
            spark, data_dir, str(tmp_path / "output")
        )
    assert clean_df.count() == 2


def test_running_stream_replaces_placeholder_for_unreviewed_brand(
    spark, store, tmp_path
):
    data_dir = write_tables(
        tmp_path / "input", products=[{"asin": "A", "brand": "Acme"}]
    )
    tables = SourceTables(spark, data_dir)
    reviews_df = tables.stream("reviews", files_per_batch=1)
    query = reports.track_brand_stats(
        reviews_df, tables.products, store, interval="100 milliseconds"
    )
    try:
        assert to_tuples(store.read(reports.BRAND_STATS)) == [("Acme", 1, None, None)]
        write_tables(tmp_path / "input", reviews=[{"asin": "A", "overall": 4}])
        query.processAllAvailable()
        assert to_tuples(store.read(reports.BRAND_STATS)) == [("Acme", 1, 4.0, None)]
        assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    finally:
        query.stop()
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)
