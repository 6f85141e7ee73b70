"""Export tables as portable CSV files that round-trip without data loss."""

import csv
import gzip
import io
import json
import re
import shutil
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from starsift.operators.cleaning import cast_columns
from starsift.sources.location import Location
from starsift.sources.task_files import resolve_filesystem
from starsift.workspace import brief_folder

# Escape quotes by doubling and preserve whitespace. Null is an empty field; an empty string is "".
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Limit file size, because each multiline CSV file is read by a single task.
RECORDS_PER_FILE = 250_000

# Stores the schema and serves as a completion marker: it is empty while an export is being written.
SCHEMA_FILE = "_schema.json"
PART_FILE_PATTERN = re.compile(r"export-\d+\.csv(\.gz)?")


def export_csv(df: DataFrame, export_dir: str, *, compress: bool = False) -> None:
    """Write ``df`` as CSV files with headers directly in ``export_dir``, replacing any prior export.

    The output is staged first, so a failed query leaves the previous export intact. Tasks then
    overwrite the numbered part files. No files are deleted: stale parts are truncated to the
    header, and unrelated files are left untouched.

    If ``compress`` is set, the files are gzipped and end in ``.csv.gz``.
    """
    spark = df.sparkSession
    if len(df.columns) == 1 and not df.where(df[0].isNull()).isEmpty():
        raise ValueError(
            "A lone null would be an empty line, which readers skip; add a column"
        )
    codec, suffix = ("gzip", ".csv.gz") if compress else ("none", ".csv")
    with brief_folder(spark) as temp_dir:
        staging = Location(spark, temp_dir) / "csv"
        target = Location(spark, export_dir)
        writer = df.write.options(
            **CSV_WRITE_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
        )
        writer.csv(staging.path, compression=codec)
        (target / SCHEMA_FILE).write_text("")
        _copy_parts(staging, target, df.columns, suffix)
        (target / SCHEMA_FILE).write_text(df.schema.json())


def read_csv_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export as strings and cast to its saved schema; failed casts become null."""
    schema_file = Location(spark, export_dir) / SCHEMA_FILE
    if not (schema_file.is_file() and (schema_json := schema_file.read_text())):
        raise LookupError(f"There is no finished export in {export_dir}")
    schema = StructType.fromJson(json.loads(schema_json))
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    # Both empty fields and nullValue are read as null, so use a marker that won't match real data.
    reader = spark.read.schema(string_schema).options(
        **CSV_WRITE_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    df = reader.csv(export_dir, pathGlobFilter="export-*.{csv,csv.gz}")
    return cast_columns(df, {field.name: field.dataType for field in schema})


def _copy_parts(
    staging: Location, target: Location, columns: list[str], suffix: str
) -> None:
    source_names = [name for name in staging.children() if name.endswith(suffix)]
    target_names = [f"export-{index:06d}{suffix}" for index in range(len(source_names))]
    target_names += sorted(
        set(filter(PART_FILE_PATTERN.fullmatch, target.children())).difference(
            target_names
        )
    )

    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(columns)
    header_bytes = header.getvalue().encode()
    source_uri = staging.uri()
    target_uri = target.uri()

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_dir), (target_fs, target_dir) = resolve_filesystem(
            source_uri
        ), resolve_filesystem(target_uri)
        for batch in batches:
            for target_name, source_name in zip(*batch.to_pydict().values()):
                source_path = f"{source_dir}/{source_name}"
                target_path = f"{target_dir}/{target_name}"
                empty_part = (
                    gzip.compress(header_bytes)
                    if target_name.endswith(".gz")
                    else header_bytes
                )
                input_stream = source_name and source_fs.open_input_stream(
                    source_path, compression=None
                )
                with input_stream or io.BytesIO(empty_part) as source:
                    with target_fs.open_output_stream(
                        target_path, compression=None
                    ) as sink:
                        shutil.copyfileobj(source, sink)
            yield batch

    source_names += [None] * (len(target_names) - len(source_names))
    manifest = staging.spark.createDataFrame(
        pa.table({"name": target_names, "part": source_names})
    )
    copied = manifest.repartition(len(target_names)).mapInArrow(
        copy_parts, manifest.schema
    )
    copied.write.format("noop").mode("append").save()
