"""Load review, product and recommendation files into typed DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.records import (
    STRICT_JSON_OPTIONS,
    split_csv_fields,
    get_csv_value,
    ends_with_first_object,
    restore_number_literals,
)
from starsift.operators.cleaning import explode_recommendations
from starsift.sources.deliveries import FileSource

# Source schemas: each output column maps to its source field name and, for JSON, its data type.
REVIEW_FIELDS = {
    "asin": ("asin", "string"),
    "reviewer_id": ("reviewerID", "string"),
    "review_text": ("reviewText", "string"),
    "summary": ("summary", "string"),
    "overall": ("overall", "double"),
    "helpful": ("helpful", "array<bigint>"),
    "unix_review_time": ("unixReviewTime", "bigint"),
}
PRODUCT_FIELDS = {
    name: name
    for name in ("asin", "title", "brand", "price", "categories", "description")
}
RECOMMENDATION_FIELDS = {"asins": "asins", "do_recommend": "reviews.doRecommend"}


def load_reviews(delivery: FileSource) -> DataFrame:
    """Parse each JSON line into a typed row, preserving invalid lines in ``corrupt_record``.

    A type mismatch nulls only the affected column. If a line is not a single JSON object, all
    parsed columns are null.
    """
    schema = ", ".join(
        f"{key} {data_type}" for key, data_type in REVIEW_FIELDS.values()
    )
    options = {
        **STRICT_JSON_OPTIONS,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_rejected",
    }
    line = F.col("line")
    parsed = F.from_json(
        F.when(ends_with_first_object(line), line),
        f"{schema}, _rejected string",
        options,
    )
    is_corrupt = F.expr("parsed IS NULL OR parsed._rejected = line")
    # Wrap the struct in a generator so the optimizer doesn't repeat the parse in downstream filters.
    parsed_df = delivery.json_lines().withColumn(
        "parsed", F.explode_outer(F.array(parsed))
    )

    def extract_field(key: str, data_type: str) -> Column:
        value = F.col("parsed")[key]
        return (
            restore_number_literals(value, line, key)
            if data_type == "string"
            else value
        )

    return parsed_df.select(
        "file_name",
        *[extract_field(*field).alias(name) for name, field in REVIEW_FIELDS.items()],
        F.when(is_corrupt, line).alias("corrupt_record"),
    )


def load_csv(delivery: FileSource, fields: Mapping[str, str]) -> DataFrame:
    """Load CSV records as string columns; ``fields`` maps output columns to header names.

    Names are resolved against each file's own header. Empty and missing fields are null.
    """

    def extract_field(header_name: str) -> Column:
        return get_csv_value(
            "fields", F.array_position("header", header_name).cast("int") - 1
        )

    records = delivery.csv_records().where("NOT is_header")
    records = records.withColumn("fields", split_csv_fields("record"))
    return records.select(
        "file_name", *[extract_field(key).alias(name) for name, key in fields.items()]
    )


def load_products(delivery: FileSource) -> DataFrame:
    """Load catalogue records, keeping all values as strings to preserve leading zeros."""
    return load_csv(delivery, PRODUCT_FIELDS)


def load_answers(delivery: FileSource) -> DataFrame:
    """Load recommendations, exploding each record into one row per listed product ID."""
    recommendations = explode_recommendations(load_csv(delivery, RECOMMENDATION_FIELDS))
    return recommendations.select("file_name", "asins", "asin", "do_recommend")
