"""Data quality checks for records that reports would silently drop, misread or double-count."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.catalogue import category_entries, is_known_brand, strict_price
from starsift.functions.columns import column, digest
from starsift.operators.cleaning import is_complete_review
from starsift.operators.totals import (
    aggregate_to_rows,
    count_listings,
    aggregate_ratings,
)


def profile_table(source_name: str, df: DataFrame) -> DataFrame:
    """Return each column's position, data type, row count and null count in a single scan."""
    column_stats = [
        F.struct(
            F.lit(source_name).alias("source"),
            F.lit(position).alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(column(name).isNull()).alias("null_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, 1)
    ]
    return aggregate_to_rows(df, column_stats)


def validate_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Count the reviews that violate each data quality rule."""
    rules = {
        "null_asin": F.col("asin").isNotNull(),
        "null_text": F.col("review_text").isNotNull(),
        "bad_stars": F.col("overall").isin(1, 2, 3, 4, 5),
        "no_votes": F.get("helpful", 1).isNotNull(),
        "bad_time": F.col("unix_review_time") > 0,
    }
    counts = (
        reviews.groupBy("asin")
        .agg(*_count_violations(rules))
        .join(count_listings(products), "asin", "left")
        .withColumn(
            "not_in_catalogue",
            F.expr("IF(listings IS NULL, total_rows - null_asin, 0)"),
        )
    )
    rule_names = [*rules, "not_in_catalogue"]
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ["total_rows", *rule_names]
    ]
    return _unpivot_rule_counts("reviews", counts.agg(*sums), rule_names)


def validate_products(products: DataFrame) -> DataFrame:
    """Count the listings that violate each data quality rule."""
    rules = {
        "null_asin": F.col("asin").isNotNull(),
        "no_brand": is_known_brand(),
        "bad_price": strict_price().isNotNull(),
        "no_categories": F.size(category_entries()) > 0,
    }
    return _unpivot_rule_counts(
        "products", products.agg(*_count_violations(rules)), rules
    )


def validate_recommendations(recommendations: DataFrame) -> DataFrame:
    """Count the recommendations that violate each data quality rule."""
    rules = {
        "null_asins": F.col("asins").isNotNull(),
        "bad_flag": F.col("do_recommend").isin("TRUE", "FALSE"),
    }
    counts = recommendations.agg(*_count_violations(rules))
    return _unpivot_rule_counts("recommendations", counts, rules)


def reconcile_review_counts(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Count raw reviews by outcome, along with the rows they add to scored and period tables."""
    text_key = F.when(is_complete_review(), digest("review_text")).alias("text_key")
    review_counts = (
        reviews.groupBy("asin", text_key)
        .agg(F.count("*").alias("copies"))
        .groupBy("asin")
        .agg(
            F.expr("sum(IF(text_key IS NULL, copies, 0)) AS incomplete"),
            F.expr("sum(IF(text_key IS NULL, 0, copies - 1)) AS duplicate"),
            F.count("text_key").alias("clean"),
        )
    )
    catalogue_counts = products.groupBy("asin").agg(
        F.count("*").alias("listings"), F.count_distinct("brand").alias("brands")
    )
    outcome = (
        F.when(F.col("state") != "clean", F.col("state"))
        .when(F.col("listings").isNull(), "not_in_catalogue")
        .when(F.col("brands") == 0, "no_brand")
        .otherwise("scored")
    )
    return (
        review_counts.join(catalogue_counts, "asin", "left")
        .unpivot(
            ["listings", "brands"],
            ["incomplete", "duplicate", "clean"],
            "state",
            "reviews",
        )
        .where("reviews > 0")
        .groupBy(outcome.alias("fate"))
        .agg(
            F.sum("reviews").alias("review_count"),
            F.expr(
                "sum(IF(state = 'clean', reviews * coalesce(brands, 0), 0)) AS scored_rows"
            ),
            F.expr("sum(reviews * coalesce(listings, 0)) AS period_rows"),
        )
    )


def catalogue_conflicts(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Report products with duplicate listings: distinct value counts and review join fan-out."""
    duplicates = (
        products.where("asin IS NOT NULL")
        .groupBy("asin")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("brand").alias("brand_count"),
            F.count_distinct("price").alias("price_count"),
            F.count_distinct(digest("categories")).alias("categories_count"),
        )
        .where("row_count > 1")
    )
    return (
        duplicates.join(aggregate_ratings(reviews), "asin", "left")
        .select(*duplicates.columns, F.zeroifnull("reviews").alias("review_count"))
        .withColumn("extra_reviews", F.expr("review_count * (row_count - 1)"))
    )


def _count_violations(rules: Mapping[str, Column]) -> list[Column]:
    """Build aggregates that count all rows and the rows where each rule is false or null."""
    row_count = F.count("*")
    violations = [
        (row_count - F.count_if(is_valid)).alias(name)
        for name, is_valid in rules.items()
    ]
    return [row_count.alias("total_rows"), *violations]


def _unpivot_rule_counts(
    source_name: str, counts: DataFrame, rule_names: Iterable[str]
) -> DataFrame:
    unpivoted = counts.unpivot("total_rows", list(rule_names), "rule", "bad_rows")
    return unpivoted.select(
        F.lit(source_name).alias("source"), "rule", "bad_rows", "total_rows"
    )
