"""Ranking and row numbering without moving a whole table or group into a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName
from starsift.workspace import materialize

# Up to this rank, Spark applies a map-side window group limit before the shuffle.
MAP_SIDE_RANK_LIMIT = 1000

# For larger limits, each group is first ranked within this many independent salt buckets.
RANKING_PARTITIONS = 256

SINGLE_TASK_MAX_ROWS = 100_000


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position``."""
    if n > MAP_SIDE_RANK_LIMIT:
        salt = F.pmod(F.xxhash64("*"), F.lit(RANKING_PARTITIONS))
        df = _rank_and_limit(df, [*group_by, salt], order_by, n).drop("_rank")
    return _rank_and_limit(df, group_by, order_by, n).withColumnRenamed(
        "_rank", "position"
    )


def keep_first(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``.

    Each map task shuffles at most one row per key.
    """
    return _rank_and_limit(df, keys, order_by, 1).drop("_rank")


def top_n_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first ``n`` rows of the table, with a 1-based ``position``.

    Each task computes a local top N, so the unpartitioned window sees only ``n`` rows. If ``n`` is
    too large for a single task, distributed row numbering is used instead.
    """
    if n > SINGLE_TASK_MAX_ROWS:
        return with_row_number(df, order_by).where(F.col("position") <= n)
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )


def with_row_number(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number across the whole table.

    Each range partition is numbered locally, then offset by the row count of preceding partitions.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The low 33 bits of this ID hold the row index within the partition.
    local_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    partitioned = materialize(
        partitioned.withColumns(
            {"_range": F.spark_partition_id(), "position": local_index}
        )
    )
    offset, _ = _compute_partition_offsets(partitioned, F.lit(1))
    return partitioned.withColumn("position", offset + F.col("position") + 1).drop(
        "_range"
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], count_col: str
) -> DataFrame:
    """Add the running total of ``count_col``, excluding the current row, and its overall total.

    The new columns are ``total_before`` and ``grand_total``.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    offset, grand_total = _compute_partition_offsets(partitioned, F.col(count_col))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = offset + F.sum(count_col).over(window) - F.col(count_col)
    totals = {
        "total_before": running_total,
        "grand_total": F.lit(grand_total).cast("bigint"),
    }
    return partitioned.withColumns(totals).drop("_range")


def _rank_and_limit(
    df: DataFrame,
    group_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= n)


def _compute_partition_offsets(
    partitioned: DataFrame, weight: Column
) -> tuple[Column, int]:
    """Return the sum of ``weight`` over partitions preceding each row's own, and the grand total.

    Collects one value per partition to the driver.
    """
    totals = dict(partitioned.groupBy("_range").agg(F.sum(weight)).collect())
    ordered_totals = [
        totals.get(index, 0) for index in range(max(totals, default=0) + 1)
    ]
    offsets = list(accumulate(ordered_totals, initial=0))
    offset_array = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")
    return F.get(offset_array, "_range"), offsets[-1]
