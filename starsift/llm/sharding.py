"""Weighted rendezvous hashing, which minimizes reassignment when shards are added or removed.

See Schindelhauer and Schomaker, "Weighted Distributed Hash Tables" (2005).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName, column
from starsift.llm.rows import (
    alias_columns,
    rank_within_group,
    unwrap_columns,
    wrap_columns,
)

# Hash bits per uniform sample, chosen so that the sample is exact and below 1 as a double.
DRAW_BITS = 52


def rendezvous_shard(key: ColumnOrName, weights: Sequence[float]) -> Column:
    """Return the zero-based index of the highest-scoring shard for a key.

    Each shard scores ``weight / -ln(u)``, where ``u`` is a uniform sample hashed from the key and
    shard index, so shards receive keys in proportion to their weights. Scores are independent:
    adding a shard or increasing its weight only moves keys to that shard, and setting a weight to 0
    only reassigns that shard's keys.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(column(key), shard), 64 - DRAW_BITS)
        return F.struct(
            *alias_columns(bid=weight / -F.ln((bits + 0.5) / 2**DRAW_BITS), shard=shard)
        )

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    rows: DataFrame,
    weights: Sequence[float],
    key: ColumnOrName = "doc_id",
    record: ColumnOrName | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous zero-based position in the shard.

    Rows with equal or null keys share a shard, and every row gets a unique slot. Slots are ordered
    by a hash of ``record``, which deterministically shuffles each shard for training without
    sorting it in a single task. ``record`` defaults to ``key``; pass a higher-cardinality column
    when many rows share a key, such as a host. Output columns overwrite existing columns of the
    same name; all other columns are preserved.
    """
    record = column(key if record is None else record)
    wrapped = wrap_columns(rows, record=record, shard=rendezvous_shard(key, weights))
    ranked = rank_within_group(wrapped, "shard", ["record"])
    return unwrap_columns(ranked, shard=F.col("shard"), slot=F.col("rank"))


def write_shards(
    sharded_rows: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write ``assign_shards`` output to a new directory, partitioned as ``shard=N/shard_part=M``.

    Each partition is one Parquet file of consecutive slots, so large shards are written in
    parallel.
    """
    with_parts = sharded_rows.withColumn(
        "shard_part", F.expr(f"slot DIV {rows_per_file:d}")
    )
    partition_cols = ["shard", "shard_part"]
    with_parts.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "slot"
    ).write.parquet(output_dir, partitionBy=partition_cols)
