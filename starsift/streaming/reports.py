"""Streaming jobs that incrementally update report tables. Late reviews are never dropped."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.periods import to_epoch_day, review_month, review_time
from starsift.functions.reviews import is_complaint, vote_count
from starsift.operators.brands import (
    select_brand_listings,
    build_brand_report,
    brand_totals,
)
from starsift.operators.cleaning import explode_recommendations, cast_to_schema
from starsift.operators.reception import (
    build_answer_report,
    answer_totals,
    pair_totals,
    sentiment_totals,
)
from starsift.operators.scoring import SentimentModel
from starsift.operators.totals import (
    EXACT_STARS_MEAN,
    count_listings,
    aggregate_ratings,
)
from starsift.operators.trends import build_period_report_from_counts
from starsift.sources.store import TableStore
from starsift.streaming.runner import compacted, filter_by_batch_keys, start_stream
from starsift.workspace import materialize_table, run_concurrently

MONTHLY_REVIEWS = "live_monthly_reviews"
BRAND_STATS = "live_brand_stats"
ANSWER_SENTIMENT = "live_answer_sentiment"
NEGATIVE_BURSTS = "negative_bursts"

PRODUCT_TOTALS = "product_totals"
BRAND_TOTALS = "brand_totals"
SENTIMENT_TOTALS = "sentiment_totals"
ANSWER_TOTALS = "answer_totals"
PAIR_TOTALS = "pair_totals"

LATENESS_THRESHOLD = "INTERVAL 168 HOURS"


def track_monthly_reviews(
    reviews: DataFrame,
    products: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the monthly product aggregates changed by each batch, including late review counts."""
    is_late = F.col("loaded_at") > review_time() + F.expr(LATENESS_THRESHOLD)
    totals = (
        reviews.where("asin IS NOT NULL")
        .groupBy("asin", review_month().alias("review_month"))
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(is_late).alias("late_reviews"),
            *EXACT_STARS_MEAN.totals("overall"),
        )
    )
    listing_counts = materialize_table(count_listings(products))

    def build_report(df: DataFrame) -> DataFrame:
        return build_period_report_from_counts(
            df, listing_counts, "review_month", "late_reviews"
        )

    def write_batch(batch: DataFrame, _: int) -> None:
        with compacted(batch) as updates:
            store.upsert(
                MONTHLY_REVIEWS, build_report(updates), ["asin", "review_month"]
            )

    store.create(MONTHLY_REVIEWS, build_report(totals).schema)
    return start_stream(
        totals, store, MONTHLY_REVIEWS, write_batch, interval, mode="update"
    )


def track_brand_stats(
    reviews: DataFrame,
    products: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain product and brand totals, and update stats for the brands affected by each batch."""
    totals = aggregate_ratings(reviews)
    listings = materialize_table(select_brand_listings(products))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with compacted(batch) as new_totals:
            batch_listings = filter_by_batch_keys(listings, new_totals, ["asin"])
            old_totals = filter_by_batch_keys(
                store.read(PRODUCT_TOTALS), new_totals, ["asin"]
            )
            deltas = _compute_deltas(
                brand_totals(old_totals, batch_listings),
                brand_totals(new_totals, batch_listings),
                "brand",
            )
            with compacted(deltas) as cached_deltas:
                _merge_batch_totals(
                    store, BRAND_TOTALS, cached_deltas, ["brand"], batch_id
                )
                brands = filter_by_batch_keys(
                    store.read(BRAND_TOTALS), cached_deltas, ["brand"]
                )
                store.upsert(
                    BRAND_STATS,
                    build_brand_report(brands),
                    ["brand"],
                    batch_id=batch_id,
                )
            # Write product totals last so a replayed batch computes deltas from the same baseline.
            store.upsert(PRODUCT_TOTALS, new_totals, ["asin"], batch_id=batch_id)

    store.create(PRODUCT_TOTALS, totals.schema)
    if BRAND_STATS not in store:
        initial_totals = store.publish(
            BRAND_TOTALS, brand_totals(store.read(PRODUCT_TOTALS), listings)
        )
        store.publish(BRAND_STATS, build_brand_report(initial_totals))
    return start_stream(
        totals, store, BRAND_STATS, write_batch, interval, mode="update"
    )


def track_answer_sentiment(
    reviews: DataFrame,
    recommendations: DataFrame,
    model: SentimentModel,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain sentiment and vote aggregates per recommendation answer from both streams.

    A stream-stream join would keep unbounded state and emit every pair. Instead, each side
    maintains its own per-product totals, and each batch adds only the new pairs it produces.
    """
    events = reviews.select(
        "asin", "review_text", vote_count().alias("vote_count")
    ).unionByName(
        explode_recommendations(recommendations)
        .select("asin", "do_recommend")
        .dropna(),
        allowMissingColumns=True,
    )

    def aggregate_sentiment(df: DataFrame) -> DataFrame:
        return sentiment_totals(model.label(df.where("do_recommend IS NULL")))

    def build_report() -> DataFrame:
        return build_answer_report(store.read(PAIR_TOTALS)).withColumnRenamed(
            "count", "pair_count"
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with compacted(aggregate_sentiment(batch)) as new_sentiment, compacted(
            answer_totals(batch)
        ) as new_answers:
            old_sentiment = filter_by_batch_keys(
                store.read(SENTIMENT_TOTALS), new_answers, ["asin"]
            )
            old_answers = filter_by_batch_keys(
                store.read(ANSWER_TOTALS), new_sentiment, ["asin"]
            )
            new_answer_pairs = pair_totals(
                old_sentiment.union(new_sentiment), new_answers
            )
            merge_totals = partial(_merge_batch_totals, store, batch_id=batch_id)
            # Update pair totals first, while both sides still hold their pre-batch totals.
            with compacted(
                new_answer_pairs.union(pair_totals(new_sentiment, old_answers))
            ) as deltas:
                merge_totals(PAIR_TOTALS, deltas, ["recommendation"])
            run_concurrently(
                store.spark,
                lambda: merge_totals(SENTIMENT_TOTALS, new_sentiment, ["asin"]),
                lambda: merge_totals(
                    ANSWER_TOTALS, new_answers, ["asin", "do_recommend"]
                ),
            )
        store.publish(ANSWER_SENTIMENT, build_report())

    store.create(SENTIMENT_TOTALS, aggregate_sentiment(events).schema)
    store.create(ANSWER_TOTALS, answer_totals(events).schema)
    initial_pairs = pair_totals(store.read(SENTIMENT_TOTALS), store.read(ANSWER_TOTALS))
    store.create(PAIR_TOTALS, initial_pairs.schema)
    store.create(ANSWER_SENTIMENT, build_report().schema)
    return start_stream(events, store, ANSWER_SENTIMENT, write_batch, interval)


def track_negative_bursts(
    reviews: DataFrame,
    store: TableStore,
    interval: str | None = None,
    window_days: int = 7,
    min_negative: int = 3,
) -> StreamingQuery:
    """Maintain per-product alerts for negative review bursts in ``window_days`` sliding windows.

    A window starts at every UTC midnight. Its alert is active while at least ``min_negative`` of
    its reviews, and at least half, have one or two stars, so late reviews can retract an alert.
    """
    # Each state row holds the windows starting on ``window_days`` consecutive days, so a review
    # updates at most two rows instead of one per window.
    blocks = F.expr(
        f"sequence(floor((day - {window_days - 1}) / {window_days}), floor(day / {window_days}))"
    )
    window_predicates = [
        f"day - block * {window_days} BETWEEN {offset} AND {offset + window_days - 1}"
        for offset in range(window_days)
    ]
    window_aggs = [
        F.expr(
            f"(count_if({pred}) AS review_count, count_if({pred} AND negative) AS negative_count)"
        )
        for pred in window_predicates
    ]
    counts = (
        reviews.select(
            "asin", to_epoch_day().alias("day"), is_complaint().alias("negative")
        )
        .dropna(subset=["asin", "day"])
        .withColumn("block", F.explode(blocks))
        .groupBy("asin", "block")
        .agg(F.array(*window_aggs).alias("windows"))
    )
    # Counts only increase, so a window below ``min_negative`` has never had an alert to retract.
    candidates = (
        counts.select(
            "asin", "block", F.posexplode("windows").alias("offset", "window")
        )
        .where(F.col("window.negative_count") >= min_negative)
        .selectExpr(
            "asin",
            f"date_from_unix_date(block * {window_days} + offset) AS window_start",
            "window.*",
        )
    )

    def write_batch(batch: DataFrame, _: int) -> None:
        is_retracted = F.expr("2 * negative_count < review_count")
        with compacted(batch) as updates:
            store.upsert(
                NEGATIVE_BURSTS, updates, ["asin", "window_start"], delete=is_retracted
            )

    store.create(NEGATIVE_BURSTS, candidates.schema)
    return start_stream(
        candidates, store, NEGATIVE_BURSTS, write_batch, interval, mode="update"
    )


def _merge_batch_totals(
    store: TableStore, name: str, totals: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add a batch's totals to the stored totals. Idempotent for a given ``batch_id``."""
    existing_df = store.read(name)
    combined_df = filter_by_batch_keys(existing_df, totals, keys).unionByName(totals)
    sum_exprs = [
        F.sum(column).alias(column)
        for column in existing_df.columns
        if column not in keys
    ]
    merged_df = cast_to_schema(
        combined_df.groupBy(*keys).agg(*sum_exprs), existing_df.schema
    )
    store.upsert(name, merged_df, keys, batch_id=batch_id)


def _compute_deltas(
    old_totals: DataFrame, new_totals: DataFrame, key: str
) -> DataFrame:
    """Return the change in each total per key. An unchanged infinite total has a delta of zero."""
    delta_exprs = [
        f"IF(new.{name} <=> old.{name}, 0, nvl(new.{name}, 0) - nvl(old.{name}, 0)) AS {name}"
        for name in new_totals.columns
        if name != key
    ]
    return (
        new_totals.alias("new")
        .join(old_totals.alias("old"), key)
        .selectExpr(key, *delta_exprs)
    )
