"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName
from starsift.sources.location import Location
from starsift.workspace import create_scratch_folder

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Typical Parquet row group size. A row group is the smallest unit that a task can read.
ROW_GROUP_BYTES = 128 * 1024**2


def document_key() -> Column:
    """Return a non-null document join key that distinguishes texts with the same id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet and clean up its upstream shuffle files.

    ``path`` defaults to a location in the shared scratch folder.
    """
    spark = rows.sparkSession
    path = path or f"{create_scratch_folder(spark)}/table"
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def read_parquet_parallel(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table so that expensive per-row work can run on all cores.

    A single file small enough to be one row group is repartitioned and materialized once. Other
    tables are read in place.
    """
    rows = spark.read.parquet(path)
    location = Location(spark, path)
    if not location.is_file() or location.size() > ROW_GROUP_BYTES:
        return rows
    return stored(rows.repartition(spark.sparkContext.defaultParallelism))


def wrap_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with temporary ones."""
    return rows.select(F.struct("*").alias("row"), *alias_columns(**temp_columns))


def unwrap_columns(wrapped: DataFrame, **output_columns: Column) -> DataFrame:
    """Restore the input columns and add ``output_columns``, overwriting any of the same name."""
    row = F.col("row")
    for name, value in output_columns.items():
        row = row.withField(name, value)
    return wrapped.select(row.alias("row")).select("row.*")


def alias_columns(**columns: Column) -> list[Column]:
    return [value.alias(name) for name, value in columns.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.get(F.transform(F.array(value), body), 0)


def bisect_right(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""

    def search_step(index: Column, bit: Column) -> Column:
        candidate = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            index
        )

    top_bit = F.ceil(F.log2(F.greatest(F.size(sorted_array), F.lit(1)))).cast("int")
    return F.aggregate(F.sequence(top_bit, F.lit(0)), F.lit(0), search_step)


def rank_within_group(
    rows: DataFrame, group_col: str, keys: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``rank``, a contiguous zero-based row number within each non-null ``group_col`` value.

    Rows are ordered by the hash of ``keys``, independent of partitioning. Each group is split into
    hash ranges that are numbered in parallel, then offset by the cumulative size of the preceding
    ranges. The keys are read twice, so ``rows`` must be deterministic.
    """
    key_hash = F.xxhash64(*keys)
    range_bits = get_shuffle_partitions(rows.sparkSession).bit_length()
    bucketed = rows.withColumn("_range", F.shiftright(key_hash, 64 - range_bits))
    running_total = F.sum("count").over(Window.partitionBy(group_col).orderBy("_range"))
    sizes = bucketed.groupBy(group_col, "_range").count()
    offsets = sizes.select(
        group_col, "_range", (running_total - F.col("count")).alias("_start")
    )
    local_rank = F.row_number().over(
        Window.partitionBy(group_col, "_range").orderBy(key_hash, *keys)
    )
    ranked = bucketed.join(offsets, [group_col, "_range"]).withColumn(
        "rank", F.col("_start") + local_rank - 1
    )
    return ranked.drop("_range", "_start")
