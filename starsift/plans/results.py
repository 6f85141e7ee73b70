"""The main job, which publishes the eight result tables, and its downstream jobs."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.charts import CHARTS, chart_points
from starsift.operators.cleaning import explode_recommendations
from starsift.operators.merging import split_by_load_time
from starsift.operators.results import (
    compare_results,
    compute_control_totals,
    describe_tables,
    build_period_tables,
    publish_results,
    relabel_scored_reviews,
)
from starsift.operators.scoring import SentimentModel
from starsift.operators.training import FEATURE_LIMIT, fit_weights
from starsift.operators.trends import aggregate_by_month
from starsift.plans.increments import LOAD_CUTOFF
from starsift.sources.accounting import LOADERS, validate_source
from starsift.sources.deliveries import LandingFolder, LandingTable
from starsift.sources.store import TableStore
from starsift.sources.tables import SourceTables
from starsift.workspace import materialize, materialize_table, run_concurrently

BUSIEST_MONTHS = """
    WITH peaks AS (
        SELECT asin,
               substr(review_month, 1, 4) AS review_year,
               count(*) AS active_months,
               min_by(review_month, struct(-num_reviews, review_month)) AS peak_month,
               max(num_reviews) AS peak_reviews
        FROM monthly_reviews
        GROUP BY ALL
    )
    SELECT asin, review_year, num_reviews, active_months, peak_month, peak_reviews
    FROM yearly_reviews JOIN peaks USING (asin, review_year)
"""


def publish_all_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish the eight result tables, and return their row counts and control totals."""
    return compute_control_totals(_publish_from_tables(spark, data_dir, output_dir))


def results_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the eight result tables from the raw files in the landing table."""
    tables = SourceTables(spark, data_dir)
    source_dfs = [
        load(LandingTable(tables.source_files, name)) for name, load in LOADERS.items()
    ]
    return _publish_from_files(
        TableStore(spark, output_dir), *source_dfs, tables.lexicon
    )


def results_from_folders(
    spark: SparkSession,
    reviews: str,
    products: str,
    recommendations: str,
    output_dir: str,
    weights: DataFrame | None = None,
) -> DataFrame:
    """Publish the eight result tables from three raw files or folders.

    If ``weights`` is omitted, a sentiment model is trained on the review star ratings.
    Warns about files that are not fully read, and raises if a source has no valid rows.
    """
    source_dfs = []
    for (name, load), path in zip(
        LOADERS.items(), (reviews, products, recommendations)
    ):
        source = LandingFolder(spark, path, name)
        source_dfs.append(load(source))
        validate_source(path, source, source_dfs[-1])
    return _publish_from_files(TableStore(spark, output_dir), *source_dfs, weights)


def swap_sentiment_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the results, relabel them with a model trained on ratings, and report label changes.

    The CSV export of the scored reviews is gzipped because it is written once per model.
    """
    tables = SourceTables(spark, data_dir)
    folder = _publish_from_tables(
        spark, data_dir, output_dir, compress_csv=True
    ).root.path
    weights = fit_weights(tables.reviews, FEATURE_LIMIT)
    return relabel_stored_results(
        spark, folder, tables.recommendations, weights, compress_csv=True
    )


def relabel_stored_results(
    spark: SparkSession,
    output_dir: str,
    recommendations: DataFrame,
    weights: DataFrame,
    *,
    compress_csv: bool = False,
) -> DataFrame:
    """Relabel stored results with ``weights`` and count reviews by brand, old and new label."""
    store = TableStore(spark, output_dir)
    answers = explode_recommendations(recommendations)
    return relabel_scored_reviews(
        store, answers, SentimentModel(weights), compress_csv=compress_csv
    )


def compare_result_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = LOAD_CUTOFF,
) -> DataFrame:
    """Compare the eight result tables built with and without the rows loaded since ``cutoff``.

    Both runs and their diff are written to the ``old``, ``new`` and ``changes`` output subfolders.
    The CSV export of each run is gzipped.
    """
    tables = SourceTables(spark, data_dir)
    root = TableStore(spark, output_dir).root
    old_dir, new_dir, changes_dir = (
        (root / name).path for name in ("old", "new", "changes")
    )
    model = SentimentModel(tables.lexicon)

    def publish(
        folder: str, reviews: DataFrame, products: DataFrame, recommendations: DataFrame
    ) -> None:
        store = TableStore(spark, folder)
        answers = explode_recommendations(recommendations)
        publish_results(store, reviews, products, answers, model, compress_csv=True)

    source_dfs = [tables.reviews, tables.products, tables.recommendations]
    baseline_dfs = [split_by_load_time(df, cutoff)[0] for df in source_dfs]
    run_concurrently(
        spark,
        partial(publish, old_dir, *baseline_dfs),
        partial(publish, new_dir, *source_dfs),
    )
    return compare_stored_results(spark, old_dir, new_dir, changes_dir)


def compare_stored_results(
    spark: SparkSession, old_dir: str, new_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows that differ between two stored runs and save them as ``<table>_changes``."""
    return compare_results(
        *[TableStore(spark, folder) for folder in (old_dir, new_dir, output_dir)]
    )


def describe_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the result tables and list their columns, sizes and purposes, for a table picker."""
    return describe_tables(_publish_from_tables(spark, data_dir, output_dir))


def result_charts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the result tables and return the data points for each table's chart."""
    store = _publish_from_tables(spark, data_dir, output_dir)
    charts = run_concurrently(
        spark, *[partial(chart_points, store, name) for name in CHARTS]
    )
    return reduce(DataFrame.unionByName, charts)


def query_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    query: str = BUSIEST_MONTHS,
) -> DataFrame:
    """Publish the period tables and run a SQL query (default: each product's busiest months)."""
    tables = SourceTables(spark, data_dir)
    store = TableStore(spark, output_dir)
    store.publish_all(
        build_period_tables(
            materialize(aggregate_by_month(tables.reviews)), tables.products
        )
    )
    return store.sql(query)


def _publish_from_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    *,
    compress_csv: bool = False,
) -> TableStore:
    tables = SourceTables(spark, data_dir)
    store = TableStore(spark, output_dir)
    answers = explode_recommendations(tables.recommendations)
    model = SentimentModel(tables.lexicon)
    source_dfs = tables.reviews, tables.products, answers
    publish_results(store, *source_dfs, model, compress_csv=compress_csv)
    return store


def _publish_from_files(
    store: TableStore,
    reviews: DataFrame,
    listings: DataFrame,
    answers: DataFrame,
    weights: DataFrame | None,
) -> DataFrame:
    def stage(df: DataFrame, *columns: str) -> DataFrame:
        # File sizes are heavily skewed, so rebalance the required columns after parsing.
        rebalanced = df.select(*columns).hint("rebalance")
        return materialize_table(
            rebalanced.withColumn("number", F.monotonically_increasing_id())
        )

    reviews, listings, answers = run_concurrently(
        store.spark,
        partial(
            stage,
            reviews,
            "asin",
            "review_text",
            "overall",
            "helpful",
            "unix_review_time",
        ),
        partial(stage, listings, "asin", "brand", "price", "categories"),
        partial(stage, answers, "asin", "do_recommend"),
    )
    reviews = reviews.withColumnRenamed("number", "review_id")
    model = SentimentModel(fit_weights(reviews) if weights is None else weights)
    # Break ties between duplicates by value so results do not depend on file or record order.
    publish_results(
        store,
        reviews,
        listings,
        answers,
        model,
        prefer_review=["overall", F.asc_nulls_last("vote_count")],
        prefer_listing=[F.asc_nulls_last("price")],
    )
    return compute_control_totals(store)
