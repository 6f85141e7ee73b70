"""Incremental merges of newly loaded rows into stored tables.

Each merge writes only the rows or partitions that change. Merges are idempotent, and an interrupted
merge can be completed by rerunning it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import digest
from starsift.functions.periods import start_of_day, review_date
from starsift.operators.cleaning import is_complete_review, cast_to_schema
from starsift.operators.joins import join_null_safe
from starsift.operators.ordering import keep_first
from starsift.operators.scoring import SentimentModel
from starsift.operators.totals import roll_up
from starsift.operators.trends import (
    aggregate_by_month,
    months_to_years,
    build_period_report,
    aggregate_by_year,
)
from starsift.sources.store import TableStore
from starsift.workspace import materialize_table, run_concurrently

CATALOGUE_TABLE = "catalogue"
LABELLED_REVIEWS_TABLE = "labelled_reviews"
LABELLED_REVIEW_KEYS = ("text_key", "asin")
PERIOD_TOTALS_TABLE = "period_totals"
MERGED_REVIEWS_TABLE = "merged_reviews"


def split_by_load_time(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split rows into those loaded before ``cutoff`` and the rest, including null load times."""
    loaded_at = F.col("loaded_at")
    cutoff_ts = start_of_day(cutoff)
    return df.where(loaded_at < cutoff_ts), df.where(
        (loaded_at >= cutoff_ts) | loaded_at.isNull()
    )


def upsert_listings(store: TableStore, products: DataFrame) -> None:
    """Upsert the latest listing for each product into the ``catalogue`` table.

    An out-of-order listing does not overwrite a newer one.
    """
    order_by = [F.desc_nulls_last("loaded_at"), F.desc("product_row_id")]
    columns = ["asin", "product_row_id", "brand", "price", "categories", "loaded_at"]
    changes = keep_first(
        products.where("asin IS NOT NULL").select(*columns), ["asin"], order_by
    )
    if CATALOGUE_TABLE in store:
        version = F.struct("loaded_at", "product_row_id")
        existing = store.read(CATALOGUE_TABLE).select("asin", version.alias("stored"))
        is_newer = F.col("stored").isNull() | (version > F.col("stored"))
        changes = changes.join(existing, "asin", "left").where(is_newer).drop("stored")
    store.upsert(CATALOGUE_TABLE, changes, ["asin"])


def upsert_labelled_reviews(
    store: TableStore, reviews: DataFrame, model: SentimentModel
) -> None:
    """Upsert the latest review per product and text, with its label, into ``labelled_reviews``.

    A newer duplicate updates the rating but reuses the stored label, so only new texts are scored.
    The table stores a digest instead of the full text.
    """
    keys = list(LABELLED_REVIEW_KEYS)
    keyed_reviews = reviews.where(is_complete_review()).withColumn(
        "text_key", digest("review_text")
    )
    if LABELLED_REVIEWS_TABLE in store:
        existing = store.read(LABELLED_REVIEWS_TABLE).selectExpr(
            *keys, "review_id AS stored_id", "predicted_sentiment AS stored_label"
        )
        newer_reviews = (
            keep_first(keyed_reviews, keys, [F.desc("review_id")])
            .join(existing, keys, "left")
            .where("stored_id IS NULL OR review_id > stored_id")
        )
        label = F.coalesce("stored_label", "predicted_sentiment")
        changes = model.label(
            newer_reviews, F.expr("IF(stored_id IS NULL, review_text, NULL)")
        )
        changes = changes.withColumn("predicted_sentiment", label)
    else:
        changes = keep_first(model.label(keyed_reviews), keys, [F.desc("review_id")])
    changes = changes.select(*keys, "review_id", "overall", "predicted_sentiment")
    store.upsert(LABELLED_REVIEWS_TABLE, changes, keys)


def merge_period_totals(
    store: TableStore, reviews: DataFrame, products: DataFrame
) -> None:
    """Merge reviews, including late arrivals, into ``monthly_reviews`` and ``yearly_reviews``.

    Rounded means cannot be updated incrementally, so ``period_totals`` stores exact totals per
    product and month. All three tables are partitioned by year, and only affected partitions are
    read and rewritten. Reviews merged by an earlier load are not counted again.
    """
    columns = ["review_id", "loaded_at", "asin", "overall", "unix_review_time"]
    reviews = reviews.where("asin IS NOT NULL").select(
        *columns, F.xxhash64(*columns).alias("content")
    )
    years = _collect_distinct_periods(reviews, F.zeroifnull(F.year(review_date())))
    load_id = uuid.uuid4().hex
    totals = aggregate_by_month(_register_new_reviews(store, reviews, load_id))
    schema = totals.schema
    if PERIOD_TOTALS_TABLE in store:
        totals = roll_up(
            totals.unionByName(store.read(PERIOD_TOTALS_TABLE, years)), "review_month"
        )
    totals = cast_to_schema(totals, schema)
    store.replace_partitions(
        PERIOD_TOTALS_TABLE, totals, _extract_year("review_month"), load=load_id
    )

    def write_report(
        table: str, period_col: str, to_period: Callable[[DataFrame], DataFrame]
    ) -> None:
        # A table published by another job is unpartitioned and must be rewritten in full.
        is_partitioned = table in store and store.state(table).partitioned
        monthly_totals = store.read(
            PERIOD_TOTALS_TABLE, years if is_partitioned else None
        )
        report = build_period_report(to_period(monthly_totals), products, period_col)
        store.replace_partitions(table, report, _extract_year(period_col))

    run_concurrently(
        store.spark,
        lambda: write_report("monthly_reviews", "review_month", lambda df: df),
        lambda: write_report("yearly_reviews", "review_year", months_to_years),
    )


def get_yearly_changes(store: TableStore, increment: DataFrame) -> DataFrame:
    """Return the merged yearly table with a ``change_type`` column.

    A row is inserted, updated or kept if all, some or none of its reviews came from ``increment``.
    """
    added = aggregate_by_year(increment).selectExpr(
        "asin", "review_year", "reviews AS added"
    )
    merged = months_to_years(store.read(PERIOD_TOTALS_TABLE)).select(
        "asin", "review_year", "reviews"
    )
    keys = ["asin", "review_year"]
    changes = join_null_safe(added, merged, keys, "inner").selectExpr(
        *keys, "IF(added = reviews, 'inserted', 'updated') AS change_type"
    )
    joined = join_null_safe(store.read("yearly_reviews"), changes, keys, "left")
    return joined.fillna({"change_type": "kept"})


def with_change_type(
    new_df: DataFrame,
    old_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Add ``change_type`` (inserted, updated or kept) by comparing ``new_df`` with ``old_df``."""
    values = F.struct(*compare_cols)
    old_values = old_df.select(*keys, values.alias("_earlier"))
    change_type = (
        F.when(F.col("_earlier").isNull(), "inserted")
        .when(F.col("_earlier") == values, "kept")
        .otherwise("updated")
    )
    joined = join_null_safe(new_df, old_values, keys, "left")
    return joined.withColumn("change_type", change_type).drop("_earlier")


def _register_new_reviews(
    store: TableStore, reviews: DataFrame, load_id: str
) -> DataFrame:
    """Record unmerged reviews in ``merged_reviews`` under ``load_id`` and return them.

    An entry is committed only once the totals table lists its load ID, so a merge can safely fail
    at any point. Entries are partitioned by load month, and each increment reads only the
    partitions for its own months.
    """
    keys = ["review_id", "content"]
    load_month = F.expr("zeroifnull(year(loaded_at) * 100 + month(loaded_at))")
    reviews = reviews.withColumn("arrival", load_month)
    entries = reviews.select(*keys, "arrival", F.lit(load_id).alias("load"))
    if PERIOD_TOTALS_TABLE in store:
        merged = store.read(
            MERGED_REVIEWS_TABLE, _collect_distinct_periods(reviews, F.col("arrival"))
        )
        merged = merged.where(
            F.col("load").isin(store.state(PERIOD_TOTALS_TABLE).loads)
        )
        reviews = materialize_table(
            reviews.join(merged.select(*keys), keys, "left_anti")
        )
        entries = merged.union(reviews.select(*keys, "arrival", F.lit(load_id)))
    store.replace_partitions(MERGED_REVIEWS_TABLE, entries, F.col("arrival"))
    return reviews


def _extract_year(period_col: str) -> Column:
    return F.zeroifnull(F.substring(period_col, 1, 4).cast("int"))


def _collect_distinct_periods(df: DataFrame, period_col: Column) -> set[int]:
    """Collect the distinct years or months to the driver. Their low cardinality makes this safe."""
    return {value for (value,) in df.select(period_col).distinct().collect()}
