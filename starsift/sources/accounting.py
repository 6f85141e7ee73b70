"""Load sources with per-file auditing, without overwriting tables when no rows are valid."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.records import is_malformed_csv
from starsift.sources.deliveries import DATASET_FORMATS, FileSource
from starsift.sources.loaders import load_answers, load_products, load_reviews
from starsift.sources.store import TableStore

LOADERS = {
    "reviews": load_reviews,
    "products": load_products,
    "recommendations": load_answers,
}
COUNT_COLUMNS = ("stored_rows", "corrupt_rows", "asin_count")


def load_source(store: TableStore, dataset: str, delivery: FileSource) -> DataFrame:
    """Overwrite a dataset's table if its files have any valid rows, and return a per-file report.

    The report's ``status`` comes from ``delivery.files()``, or is ``broken`` for malformed CSV
    quoting.
    """
    df = LOADERS[dataset](delivery).hint("rebalance")
    df = store.publish(dataset, df, if_any=_is_valid_record(df))
    product_counts = df.groupBy("file_name", "asin").agg(
        F.count("*").alias("rows"), F.count_if(~_is_valid_record(df)).alias("bad")
    )
    totals = product_counts.groupBy("file_name").agg(
        F.sum("rows"), F.sum("bad"), F.count("asin")
    )
    files = delivery.files().join(
        totals.toDF("file_name", *COUNT_COLUMNS), "file_name", "left"
    )
    status = F.expr(
        "IF(status = 'unreadable' AND stored_rows > 0, 'partly_read', status)"
    )
    if DATASET_FORMATS[dataset] == "csv":
        malformed = delivery.csv_records().where(is_malformed_csv("record"))
        malformed = malformed.selectExpr("file_name", "true AS broken").distinct()
        files = files.join(malformed, "file_name", "left")
        status = F.when(F.expr("status = 'read' AND broken"), "broken").otherwise(
            status
        )
    return files.select(
        "file_name", "dataset", status.alias("status"), *COUNT_COLUMNS
    ).fillna(0)


def report_unknown_files(source_files: DataFrame) -> DataFrame:
    """Return report rows for landing table files with a missing or unknown dataset."""
    unknown_files = source_files.where(
        ~F.col("dataset").isin(*LOADERS).eqNullSafe(True)
    )
    zero_counts = [f"0L AS {name}" for name in COUNT_COLUMNS]
    return unknown_files.selectExpr(
        "file_name", "dataset", "'unknown_dataset' AS status", *zero_counts
    )


def validate_source(source_name: str, delivery: FileSource, df: DataFrame) -> None:
    """Warn about files that were not fully read, and raise ``ValueError`` if no rows are valid."""
    incomplete_by_status = (
        delivery.files().where("status NOT IN ('read', 'empty')").groupBy("status")
    )
    for status, count, example in incomplete_by_status.agg(
        F.count("*"), F.min("file_name")
    ).collect():
        warnings.warn(
            f"{source_name}: {count} file(s) {status}, such as {example}", stacklevel=2
        )
    if df.where(_is_valid_record(df)).isEmpty():
        raise ValueError(f"{source_name} holds no usable rows, so nothing was replaced")


def _is_valid_record(df: DataFrame) -> Column:
    return (
        F.col("corrupt_record").isNull()
        if "corrupt_record" in df.columns
        else F.lit(True)
    )
