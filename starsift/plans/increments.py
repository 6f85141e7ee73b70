"""Incremental jobs that merge the rows loaded since ``cutoff`` into stored tables.

Target tables missing from the output folder are first bootstrapped from the earlier rows.
Each job returns the merged table with a ``change_type`` column: inserted, updated or kept.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.merging import (
    CATALOGUE_TABLE,
    LABELLED_REVIEW_KEYS,
    LABELLED_REVIEWS_TABLE,
    PERIOD_TOTALS_TABLE,
    upsert_labelled_reviews,
    upsert_listings,
    merge_period_totals,
    split_by_load_time,
    with_change_type,
    get_yearly_changes,
)
from starsift.operators.scoring import SentimentModel
from starsift.sources.store import TableStore
from starsift.sources.tables import SourceTables

LOAD_CUTOFF = date(2023, 1, 1)


def refresh_period_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = LOAD_CUTOFF,
) -> DataFrame:
    """Merge new and late-arriving reviews into the period tables and return the yearly table."""
    tables = SourceTables(spark, data_dir)
    store = TableStore(spark, output_dir)
    baseline, increment = split_by_load_time(tables.reviews, cutoff)
    if PERIOD_TOTALS_TABLE not in store:
        merge_period_totals(store, baseline, tables.products)
    merge_period_totals(store, increment, tables.products)
    return get_yearly_changes(store, increment)


def merge_scored_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = LOAD_CUTOFF,
) -> DataFrame:
    """Upsert into the labelled reviews, updating ratings for reposts and scoring new texts."""
    tables = SourceTables(spark, data_dir)
    store = TableStore(spark, output_dir)
    model = SentimentModel(tables.lexicon)
    baseline, increment = split_by_load_time(tables.reviews, cutoff)
    if LABELLED_REVIEWS_TABLE not in store:
        upsert_labelled_reviews(store, baseline, model)
    before = store.read(LABELLED_REVIEWS_TABLE)
    upsert_labelled_reviews(store, increment, model)
    merged = with_change_type(
        store.read(LABELLED_REVIEWS_TABLE), before, LABELLED_REVIEW_KEYS, ["review_id"]
    )
    return merged.select(
        "review_id", "asin", "overall", "predicted_sentiment", "change_type"
    )


def upsert_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = LOAD_CUTOFF,
) -> DataFrame:
    """Upsert new listings into the catalogue, keeping the latest record for each product."""
    store = TableStore(spark, output_dir)
    baseline, increment = split_by_load_time(
        SourceTables(spark, data_dir).products, cutoff
    )
    if CATALOGUE_TABLE not in store:
        upsert_listings(store, baseline)
    before = store.read(CATALOGUE_TABLE)
    upsert_listings(store, increment)
    after = store.read(CATALOGUE_TABLE).drop("loaded_at")
    return with_change_type(after, before, ["asin"], ["brand", "price", "categories"])
