"""Exact-size random sampling, independent of row order and partitioning.

Strata are defined by star class and calendar year, so there are at most 30,000. This bounds both
the stratum counts collected to the driver and the broadcast quota table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.periods import review_year
from starsift.functions.reviews import star_class
from starsift.operators.browsing import PREVIEW_ROWS
from starsift.operators.scoring import SentimentModel

# At this sample size, the standard error of a proportion is at most 0.005.
SAMPLE_SIZE_PER_YEAR = 10_000


def stratified_sample(
    reviews: DataFrame, sample_size: int = PREVIEW_ROWS, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` reviews, stratified proportionally by star class and year."""
    strata = {"star_class": star_class(), "review_year": review_year()}
    df = reviews.withColumns(strata)
    return _sample_by_quota(
        df, list(strata), lambda sizes: allocate_quotas(sample_size, sizes), seed
    )


def estimate_negative_shares(
    reviews: DataFrame,
    model: SentimentModel,
    max_per_year: int = SAMPLE_SIZE_PER_YEAR,
    seed: int = 0,
) -> DataFrame:
    """Estimate each year's share of negative reviews by labelling up to ``max_per_year`` texts."""
    df = reviews.where("review_text IS NOT NULL").withColumn(
        "review_year", review_year()
    )
    sample = _sample_by_quota(
        df, ["review_year"], lambda sizes: [min(n, max_per_year) for n in sizes], seed
    )
    return (
        model.label(sample)
        .groupBy("review_year")
        .agg(
            F.max("stratum_size").alias("review_count"),
            F.count("*").alias("scored_count"),
            F.expr("avg(int(predicted_sentiment = 'negative')) AS negative_share"),
        )
    )


def allocate_quotas(sample_size: int, sizes: Sequence[int]) -> list[int]:
    """Allocate ``sample_size`` in proportion to ``sizes`` using the largest remainder method."""
    total = sum(sizes)
    if total <= sample_size:
        return list(sizes)
    quotas = [size * sample_size // total for size in sizes]
    by_remainder = sorted(
        range(len(sizes)), key=lambda index: -(sizes[index] * sample_size % total)
    )
    for index in by_remainder[: sample_size - sum(quotas)]:
        quotas[index] += 1
    return quotas


def _sample_by_quota(
    df: DataFrame,
    strata_cols: list[str],
    quota_fn: Callable[[list[int]], list[int]],
    seed: int,
) -> DataFrame:
    """Fill each stratum's quota with the rows that have the lowest ``review_id`` hashes.

    Rows are pre-filtered by a hash threshold, so only likely candidates are shuffled and sorted
    (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013). The margin on that
    threshold keeps the probability of undersampling a stratum below 1e-20.
    """
    df = df.withColumn("_stratum", F.concat_ws("/", *strata_cols))
    sizes = df.groupBy("_stratum").agg(F.count("*").alias("stratum_size")).toArrow()
    sizes = sizes.sort_by("_stratum")
    quotas = pa.array(quota_fn(sizes["stratum_size"].to_pylist()), pa.int64())
    quota_df = df.sparkSession.createDataFrame(sizes.append_column("_quota", quotas))

    stratum_window = Window.partitionBy("_stratum").orderBy("_lot", "review_id")
    return (
        df.join(F.broadcast(quota_df), "_stratum")
        .withColumn("_lot", F.xxhash64(F.lit(seed), "review_id") / 2.0**64 + 0.5)
        .where("_lot * stratum_size <= _quota + 10 * sqrt(_quota) + 100")
        .withColumn("_rank", F.row_number().over(stratum_window))
        .where("_rank <= _quota")
        .drop("_stratum", "_quota", "_lot", "_rank")
    )
