"""Profile raw files and infer their schemas without sampling."""

from __future__ import annotations

from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.catalogue import DECIMAL_NUMBER_PATTERN
from starsift.functions.records import (
    split_csv_fields,
    get_csv_value,
    parse_json_object,
    json_type,
    tag_json_strings,
)
from starsift.operators.cleaning import cast_columns
from starsift.sources.deliveries import FileSource
from starsift.sources.loaders import load_csv

CORRUPT_FIELD = "_corrupt_record"

# Files with more distinct column names than this are assumed not to belong to a single table.
MAX_INFERRED_COLUMNS = 20_000


def profile_files(delivery: FileSource) -> DataFrame:
    """Return the format, row count and columns of each file.

    ``loaded`` is true for files that have content and were fully read.
    """
    csv_profiles = (
        delivery.csv_records()
        .groupBy("file_name", F.col("header").alias("column_names"))
        .agg((F.count("*") - 1).alias("row_count"))
    )
    entries = F.posexplode_outer(parse_json_object("line")).alias(
        "index", "field", "value"
    )
    # Count each line once, using its first entry or the null row emitted when it has no entries.
    json_profiles = (
        delivery.json_lines()
        .select("file_name", entries)
        .groupBy("file_name", "field")
        .agg(F.expr("count_if(coalesce(index, 0) = 0) AS lines"))
        .groupBy("file_name")
        .agg(
            F.sort_array(F.collect_list("field")).alias("column_names"),
            F.sum("lines").alias("row_count"),
        )
    )
    profiles = delivery.files().join(
        csv_profiles.unionByName(json_profiles), "file_name", "left"
    )
    return profiles.select(
        "file_name",
        "format",
        F.expr("row_count IS NOT NULL AND status = 'read' AS loaded"),
        "row_count",
        F.array_size("column_names").alias("column_count"),
        "column_names",
    )


def infer_json_fields(delivery: FileSource) -> DataFrame:
    """Count lines and files for each combination of top-level field and JSON type."""
    entries = F.col("entries")
    keys = F.col("entries.key")

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    corrupt_entry = F.struct(
        F.lit(CORRUPT_FIELD).alias("key"), F.lit("").alias("value")
    )
    deduplicated_entries = (
        F.when(entries.isNull(), F.array(corrupt_entry))
        .when(F.size(F.array_distinct(keys)) == F.size(entries), entries)
        .otherwise(F.filter(entries, is_last_occurrence))
    )
    return (
        delivery.json_lines()
        .withColumn("line", tag_json_strings("line"))
        .withColumn("entries", F.map_entries(parse_json_object("line")))
        .select("file_name", F.inline(deduplicated_entries))
        .groupBy(
            F.col("key").alias("field"),
            json_type("value").alias("json_type"),
            "file_name",
        )
        .agg(F.count("*").alias("lines"))
        .groupBy("field", "json_type")
        .agg(F.sum("lines").alias("line_count"), F.count("*").alias("file_count"))
    )


def infer_csv_types(delivery: FileSource) -> DataFrame:
    """Return the non-null count and narrowest compatible type for each dataset and column."""
    type_checks = _build_type_checks(F.col("value"))
    narrowest_type = F.coalesce(
        *[F.when(F.bool_and(check), name) for name, check in type_checks.items()]
    )
    return (
        delivery.csv_records()
        .withColumn("fields", F.when(~F.col("is_header"), split_csv_fields("record")))
        .select(
            "dataset", "fields", F.posexplode("header").alias("index", "column_name")
        )
        .withColumn("value", get_csv_value("fields", "index"))
        .groupBy("dataset", "column_name")
        .agg(
            F.count("value").alias("filled_count"),
            F.coalesce(narrowest_type, F.lit("string")).alias("inferred_type"),
        )
    )


def load_inferred_csv(delivery: FileSource) -> DataFrame:
    """Load a single CSV dataset with inferred types and all source columns sorted by name.

    Empty or duplicate column names (case-insensitive) get a numeric suffix, such as ``price_2``.
    """
    columns = (
        infer_csv_types(delivery).orderBy("column_name").take(MAX_INFERRED_COLUMNS + 1)
    )
    if len(columns) > MAX_INFERRED_COLUMNS or len({row.dataset for row in columns}) > 1:
        raise ValueError("The files do not form one table")
    fields = {}
    types = {}
    used_names = {"", "file_name"}
    for row in columns:
        candidates = chain(
            [row.column_name], (f"{row.column_name}_{n}" for n in count(2))
        )
        name = next(name for name in candidates if name.casefold() not in used_names)
        used_names.add(name.casefold())
        fields[name], types[name] = row.column_name, row.inferred_type
    return cast_columns(load_csv(delivery, fields), types)


def _build_type_checks(value: Column) -> dict[str, Column]:
    """Build a compatibility predicate for each type, narrowest first. Null input yields null."""

    def matches(pattern: str) -> Column:
        return value.rlike(rf"\A(?:{pattern})\z")

    def can_parse(pattern: str, data_type: str) -> Column:
        is_castable = F.when(matches(pattern), value.try_cast(data_type).isNotNull())
        return is_castable.when(value.isNotNull(), False)

    return {
        "int": can_parse("[+-]?[0-9]+", "int"),
        "bigint": can_parse("[+-]?[0-9]+", "bigint"),
        "double": matches(DECIMAL_NUMBER_PATTERN),
        "date": can_parse("(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date"),
        "boolean": matches("(?i)true|false"),
    }
