"""Read raw files from a landing table or directory and split them into lines and records."""

import re
from collections.abc import Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.columns import is_non_blank
from starsift.functions.records import (
    parse_csv_header,
    csv_records,
    detect_file_format,
    extract_first_csv_record,
)
from starsift.sources.csv_blocks import assemble_records
from starsift.sources.location import Location
from starsift.sources.task_files import resolve_filesystem

DATASET_FORMATS = {"reviews": "json", "products": "csv", "recommendations": "csv"}

# Extensions used to detect the format of files on a filesystem. A compression suffix may follow.
EXTENSIONS = {"json": "json|jsonl|ndjson", "csv": "csv"}
COMPRESSION_SUFFIX_PATTERN = r"\.(gz|bz2)$"


class FileSource(Protocol):
    """A set of JSON Lines and CSV files. Unreadable and blank files yield no lines or records.

    The format is inferred from the file name, unless the source is created with ``any_name``, in
    which case every file uses the dataset's format.
    """

    def files(self) -> DataFrame:
        """Return the ``file_name``, ``dataset``, ``format`` and ``status`` of every file.

        The status is ``skipped``, ``unreadable``, ``partly_read``, ``empty`` or ``read``.
        """

    def json_lines(self) -> DataFrame:
        """Return ``file_name`` and ``line`` for each non-blank line in the JSON files."""

    def csv_records(self) -> DataFrame:
        """Return all CSV records, including header rows.

        The columns are ``dataset``, ``file_name``, ``header`` (an array of column names),
        ``is_header`` and ``record`` (the raw text).
        """


class LandingTable:
    """Files stored as rows of ``file_name``, ``dataset`` and ``content``.

    By default, files are parsed without a shuffle. File sizes are heavily skewed, so ``spread``
    repartitions JSON lines before parsing. This suits jobs that retain the whole line, since they
    would shuffle at least as much data later.
    """

    def __init__(
        self,
        files: DataFrame,
        dataset: str | None = None,
        any_name: bool = False,
        spread: bool = False,
    ):
        self._spread = spread
        selected_files = (
            files if dataset is None else files.where(F.col("dataset") == dataset)
        )
        file_format = (
            F.lit(DATASET_FORMATS[dataset]) if any_name else detect_file_format()
        )
        self._files = selected_files.withColumn("format", file_format)

    def files(self) -> DataFrame:
        status = (
            F.when(F.col("format").isNull(), "skipped")
            .when(F.col("content").isNull(), "unreadable")
            .when(is_non_blank("content"), "read")
            .otherwise("empty")
        )
        return self._files.select(
            "file_name", "dataset", "format", status.alias("status")
        )

    def json_lines(self) -> DataFrame:
        indexed_lines = F.posexplode(F.split("content", "\n")).alias("index", "line")
        lines = (
            self._readable("json")
            .select("file_name", indexed_lines)
            .where(is_non_blank("line"))
        )
        return (
            lines.repartition("file_name", "index") if self._spread else lines
        ).drop("index")

    def csv_records(self) -> DataFrame:
        records = F.posexplode(csv_records("content")).alias("index", "record")
        return (
            self._readable("csv")
            .withColumn("header", parse_csv_header(extract_first_csv_record("content")))
            .select("dataset", "file_name", "header", records)
            .selectExpr(
                "dataset", "file_name", "header", "index = 0 AS is_header", "record"
            )
        )

    def _readable(self, file_format: str) -> DataFrame:
        return self._files.where(
            (F.col("format") == file_format) & is_non_blank("content")
        )


class LandingFolder:
    """A single file, or all files under a directory, identified by relative path.

    A single file of a known dataset is read regardless of its extension. Uncompressed files of any
    size are read in parallel blocks. A file that cannot be opened or decompressed does not block
    the others, and Spark ignores names starting with ``_`` or ``.``; ``files`` reports both cases.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dataset: str | None = None,
        any_name: bool = False,
    ):
        self._spark = spark
        self._path = str(path)
        self._dataset = dataset or self._path.rstrip("/").rpartition("/")[2]
        self._root = Location(spark, re.sub(r"[^/]*[*?\[{].*", "", self._path) or ".")
        self._format = (
            DATASET_FORMATS.get(dataset) if any_name or self._root.is_file() else None
        )

    def files(self) -> DataFrame:
        visible_uris = set(self._text().inputFiles())
        uris = sorted(
            visible_uris.union(Location(self._spark, self._path).hidden_files())
        )
        file_entries = [{"uri": uri, "visible": uri in visible_uris} for uri in uris]
        schema = pa.schema({"uri": pa.string(), "visible": pa.bool_()})
        files = self._spark.createDataFrame(pa.Table.from_pylist(file_entries, schema))
        files = files.withColumn("format", self._format_of("uri"))
        status = _file_status(F.expr("IF(visible AND format IS NOT NULL, uri, NULL)"))
        dataset = F.lit(self._dataset).alias("dataset")
        return files.select(
            self._file_name("uri"), dataset, "format", status.alias("status")
        )

    def json_lines(self) -> DataFrame:
        lines = self._lines("json").where(is_non_blank("text"))
        return lines.selectExpr("file_name", "text AS line")

    def csv_records(self) -> DataFrame:
        lines = self._lines("csv").withColumn("index", F.monotonically_increasing_id())
        return assemble_records(lines).select(
            F.lit(self._dataset).alias("dataset"), "*"
        )

    def _lines(self, file_format: str) -> DataFrame:
        """Read lines, ignoring errors only in compressed files, which ``files`` checks in full."""
        uri_col = "_metadata.file_path"
        block = F.col("_metadata.file_block_start").alias("block")
        uncompressed_lines, compressed_lines = (
            self._text(ignoreCorruptFiles=is_compressed)
            .where(
                (self._format_of(uri_col) == file_format)
                & (F.col(uri_col).rlike(COMPRESSION_SUFFIX_PATTERN) == is_compressed)
            )
            .select(self._file_name(uri_col), block, F.col("value").alias("text"))
            for is_compressed in (False, True)
        )
        return uncompressed_lines.union(compressed_lines)

    def _text(self, **options: bool) -> DataFrame:
        reader = self._spark.read.options(ignoreMissingFiles=True, **options)
        return reader.text(self._path, lineSep="\n", recursiveFileLookup=True)

    def _format_of(self, uri_col: str) -> Column:
        name = F.regexp_replace(uri_col, COMPRESSION_SUFFIX_PATTERN, "")
        format_matches = [
            F.when(name.rlike(rf"\.({extensions})$"), file_format)
            for file_format, extensions in EXTENSIONS.items()
        ]
        return F.coalesce(F.lit(self._format), *format_matches)

    def _file_name(self, uri_col: str) -> Column:
        base_depth = (
            self._root.depth() - 1 if self._root.is_file() else self._root.depth()
        )
        relative_path = F.regexp_replace(
            uri_col, rf"\A[^:]+:(?://[^/]*)?+(?:/[^/]+){{{base_depth}}}/", ""
        )
        return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        )


def _file_status(uri: Column) -> Column:
    """Probe a file to determine its read status.

    Compressed files are read in full, because Spark does not report partial reads.
    """

    def read_chunks(uri: str) -> Iterator[bytes]:
        fs, path = resolve_filesystem(uri)
        with fs.open_input_stream(path) as stream:
            while chunk := stream.read(2**16):
                yield chunk

    def get_status(uri: str | None) -> str:
        has_content = False
        try:
            for chunk in read_chunks(uri) if uri else ():
                has_content = has_content or not chunk.isspace()
                if has_content and not re.search(COMPRESSION_SUFFIX_PATTERN, uri):
                    break
        except OSError:
            return "partly_read" if has_content else "unreadable"
        return "read" if has_content else "empty" if uri else "skipped"

    @F.arrow_udf("string")
    def probe_files(uris: pa.Array) -> pa.Array:
        return pa.array(map(get_status, uris.to_pylist()), pa.string())

    return probe_files.asNondeterministic()(uri)
