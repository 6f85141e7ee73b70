"""Equi-joins for skewed and nullable keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName

# Salt buckets for a skewed key are sized so that this many fill an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 4

# Bloom filter sizing: keys per 64-bit word, and a cap on words so the filter can be broadcast.
BLOOM_KEYS_PER_WORD = 4
MAX_FILTER_WORDS = 2**20


def count_by_key(source: DataFrame, key: str) -> DataFrame:
    """Return the row ``count`` for each non-null value of ``key``."""
    return source.where(F.col(key).isNotNull()).groupBy(key).count()


def find_skewed_keys(counts: DataFrame, key: str, total_rows: Column) -> DataFrame:
    """Return the keys that need more than one salt bucket, with the bucket count as ``_parts``.

    ``counts`` is the output of ``count_by_key``. Buckets are sized relative to ``total_rows``.
    """
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_fraction = F.col("count") / total_rows
    bucket_counts = counts.select(
        key,
        F.ceil(row_fraction * num_partitions * SALT_BUCKETS_PER_PARTITION).alias(
            "_parts"
        ),
    )
    return bucket_counts.where("_parts > 1")


class KeySalter:
    """Salts skewed join keys to spread them across tasks, with or without adaptive execution (AQE).

    Join ``scatter(rows)`` to ``replicate(lookup)`` on ``keys``. Key frequencies are counted in
    ``source``, the table the rows were derived from, which takes only a single-column scan. Only
    keys that exceed one salt bucket are salted, so the size of the broadcast key list is bounded by
    the total number of buckets.

    Pass the materialized result of ``count_by_key`` as ``counts`` to avoid scanning ``source``.
    """

    def __init__(self, source: DataFrame, key: str, counts: DataFrame | None = None):
        if counts is None:
            counts = count_by_key(source, key)
            self._total = counts.select(F.sum("count")).scalar()
        else:
            # Use a literal: a subquery would recompute the sum in every plan that references it.
            self._total = F.lit(counts.select(F.sum("count")).first()[0])
        self._popular = F.broadcast(find_skewed_keys(counts, key, self._total))
        self.keys = [key, "_salt"]

    def crowds(self, rows: DataFrame, subkey: str) -> DataFrame:
        """Return the skewed values of ``subkey``, a finer-grained key within the join key.

        A skewed subkey can only occur under a skewed join key, so only those rows are counted. If
        no join key is skewed, AQE skips reading ``rows`` entirely.
        """
        candidates = rows.join(self._popular, self.keys[0], "left_semi")
        return find_skewed_keys(count_by_key(candidates, subkey), subkey, self._total)

    def scatter(self, rows: DataFrame, *hash_cols: ColumnOrName) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing ``hash_cols``."""
        return self._salted(
            rows, F.pmod(F.xxhash64(*hash_cols), F.coalesce("_parts", F.lit(1)))
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return self._salted(
            lookup, F.expr("explode(sequence(0, coalesce(_parts, 1) - 1))")
        )

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = df.join(self._popular, self.keys[0], "left")
        return with_bucket_counts.withColumn("_salt", salt).drop("_parts")


def join_salted(
    rows: DataFrame, product_lookup: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Join review-level ``rows``, derived from ``reviews``, to a lookup on salted ``asin``."""
    salter = KeySalter(reviews, "asin")
    salted = salter.scatter(rows, "review_id")
    return salted.join(salter.replicate(product_lookup), salter.keys).drop("_salt")


def join_skewed(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a key that may be skewed in ``rows`` when counting keys first would be expensive.

    AQE broadcasts ``lookup`` if it is small at runtime, and otherwise splits skewed partitions of
    ``rows`` across tasks. It only splits a join whose shuffles are not shared with other operators,
    which is not the case if ``lookup`` was just grouped by the key or the result is grouped by it
    next. Adding the key's hash to the join keys gives the join its own partitioning.
    """
    key_hash = F.xxhash64(key)
    left = rows.withColumn("_key_hash", key_hash)
    right = lookup.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", key], how).drop("_key_hash")


def apply_bloom_filter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` to those whose ``key`` may be in ``keys_df``, without shuffling them.

    Use this to prefilter wide rows before an exact join, as the result can include false positives.
    The broadcast Bloom filter is capped in size, so their rate rises beyond roughly ten million
    keys. ``keys_df`` is read twice; if it is empty, ``rows`` is not read.
    """
    num_keys = keys_df.count()
    if num_keys == 0:
        return rows.limit(0)
    num_words = min(num_keys // BLOOM_KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    shifts = range(40, 64, 6)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in shifts
    )

    def with_bloom_bits(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_hash", F.xxhash64(key))
        # A nullable join key would make Spark evaluate ``key`` a second time for the null check.
        word_index = F.zeroifnull(F.pmod("_hash", F.lit(num_words)))
        return hashed.withColumns({"_word": word_index, "_bits": F.expr(mask_sql)})

    bloom_filter = (
        with_bloom_bits(keys_df).groupBy("_word").agg(F.bit_or("_bits").alias("_seen"))
    )
    candidates = (
        with_bloom_bits(rows)
        .join(F.broadcast(bloom_filter), "_word")
        .where("_bits & _seen = _bits")
    )
    return candidates.drop("_hash", "_word", "_bits", "_seen")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
