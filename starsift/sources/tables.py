"""The source tables and their declared schemas."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.sources.location import Location

SCHEMAS = {
    "reviews": (
        "review_id bigint, asin string, reviewer_id string, review_text string, summary string, "
        "overall double, helpful array<bigint>, unix_review_time bigint, loaded_at timestamp_ntz"
    ),
    "products": (
        "product_row_id bigint, asin string, title string, brand string, price string, "
        "categories string, description string, loaded_at timestamp_ntz"
    ),
    "recommendations": "asins string, do_recommend string, loaded_at timestamp_ntz",
    "source_files": "file_name string, dataset string, content string, loaded_at timestamp_ntz",
    "sentiment_lexicon": "feature string, weight bigint",
}

ROW_ID_COLUMNS = {"reviews": "review_id", "products": "product_row_id"}

# Cap the micro-batch size so a stream interrupted during a backlog loses little progress.
BYTES_PER_BATCH = 256 * 1024**3

# By default, a file stream silently ignores new files more than a week older than the latest file.
UNLIMITED_FILE_AGE = "100000d"


class SourceTables:
    """Source tables stored in one folder, each as a file or directory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def create(self, name: str, df: DataFrame) -> None:
        """Write a new table, adding a load timestamp and, where the schema has one, a row ID."""
        schema = StructType.fromDDL(SCHEMAS[name])
        now = F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
            "timestamp_ntz"
        )
        df = df.withColumn("loaded_at", now)
        if name in ROW_ID_COLUMNS:
            df = df.withColumn(ROW_ID_COLUMNS[name], F.monotonically_increasing_id())
        df.to(schema).write.parquet(self._path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up new files."""
        path = self._path(name)
        if Location(self._spark, path).is_file():
            # The file source rejects a single file path, but accepts a glob that matches it.
            path = f"{self._data_dir}/{{{name}.parquet}}"
        reader = self._spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        if files_per_batch is None:
            return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(path)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    @property
    def reviews(self) -> DataFrame:
        return self.read("reviews")

    @property
    def products(self) -> DataFrame:
        return self.read("products")

    @property
    def recommendations(self) -> DataFrame:
        return self.read("recommendations")

    @property
    def source_files(self) -> DataFrame:
        return self.read("source_files")

    @property
    def lexicon(self) -> DataFrame:
        return self.read("sentiment_lexicon")

    def _path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"
