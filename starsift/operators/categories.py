"""Category performance metrics.

Categories are heavily skewed: nearly every product is in the root category. Reviews are therefore
aggregated per product first, categories are exploded only after the join, and partial aggregation
absorbs the fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.catalogue import (
    category_entries,
    extract_category_names,
    parse_category_paths,
    lenient_price,
    price_tier,
    strict_price,
)
from starsift.functions.means import ExactMean, Mean
from starsift.functions.periods import review_date, review_year
from starsift.operators.cleaning import clean_reviews, get_first_listings
from starsift.operators.joins import join_skewed
from starsift.operators.ordering import top_n_per_group
from starsift.operators.totals import (
    FLOAT_STARS_MEAN,
    EXACT_STARS_MEAN,
    aggregate_ratings,
)
from starsift.workspace import materialize

PATH_SEPARATOR = " > "


def explode_categories(products: DataFrame) -> DataFrame:
    """Explode each listing into one row per category entry, with its path number and depth."""
    paths = products.select(
        "product_row_id",
        "asin",
        F.posexplode(parse_category_paths()).alias("path_index", "path"),
    )
    entries = paths.select("*", F.posexplode("path").alias("entry_index", "category"))
    return entries.selectExpr(
        "product_row_id",
        "asin",
        "path_index + 1 AS path_number",
        "entry_index + 1 AS depth",
        "category",
    )


def category_stats(
    totals: DataFrame, products: DataFrame, *, distinct: bool = False
) -> DataFrame:
    """Compute the review count, mean rating and review-weighted mean price per rated category name.

    ``totals`` is the per-product output of ``aggregate_ratings``. A product's reviews are counted
    once per occurrence of the category in each listing, or once per listing with ``distinct``.
    """
    mean_price = ExactMean("price")
    entries = F.array_distinct(category_entries()) if distinct else category_entries()
    listings = products.select("asin", "categories", lenient_price().alias("price"))
    return (
        join_skewed(listings, totals, "asin")
        .withColumn("category", F.explode(entries))
        .groupBy("category")
        .agg(
            F.sum("reviews").alias("review_count"),
            *EXACT_STARS_MEAN.merged(),
            *mean_price.totals("price", weight="reviews"),
        )
        .where(EXACT_STARS_MEAN.count() > 0)
        .select(
            "category",
            "review_count",
            EXACT_STARS_MEAN.rounded(2).alias("avg_stars"),
            mean_price.rounded(2).alias("avg_price"),
        )
    )


def join_categories(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Join per-product rows to the product's first listing and explode to one row per ``category``."""
    listings = get_first_listings(products).select(
        "asin", "price", extract_category_names().alias("names")
    )
    exploded = join_skewed(totals, listings, "asin").withColumn(
        "category", F.explode_outer("names")
    )
    # With a plain explode, the optimizer would re-parse the categories to filter out empty arrays.
    return exploded.where("category IS NOT NULL").drop("names")


def category_price_ratings(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the mean rating of cleaned reviews per category, both by price tier and overall."""
    totals = aggregate_ratings(clean_reviews(reviews), stars=FLOAT_STARS_MEAN)
    category_mean = Mean("all_tiers")
    return (
        join_categories(totals, products)
        .where(strict_price().isNotNull())
        .groupBy("category", price_tier(strict_price()).alias("price_tier"))
        .agg(*_product_aggregates())
        .select(
            "*",
            *FLOAT_STARS_MEAN.merged(
                Window.partitionBy("category"), into=category_mean
            ),
        )
        .select(
            "category",
            "price_tier",
            "product_count",
            "review_count",
            FLOAT_STARS_MEAN.value().alias("avg_rating"),
            category_mean.value().alias("category_rating"),
        )
    )


def category_tree_stats(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the distinct product count, review count and mean rating per category tree node."""
    nodes = F.array_distinct(
        F.flatten(F.transform(parse_category_paths(), _path_prefixes))
    )
    return (
        get_first_listings(products)
        .join(aggregate_ratings(reviews, stars=FLOAT_STARS_MEAN), "asin", "left")
        .withColumn("node", F.explode(nodes))
        .groupBy("node")
        .agg(*_product_aggregates())
        .select(
            F.expr("split(node, ':', 2)[1] AS path"),
            F.expr("int(substring_index(node, ':', 1)) AS depth"),
            "product_count",
            "review_count",
            FLOAT_STARS_MEAN.value().alias("avg_stars"),
        )
    )


def get_top_products(
    reviews: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the most reviewed products per category and year, with their share of its reviews."""
    group_keys = ["category", "review_year"]
    totals = aggregate_ratings(
        _filter_dated_reviews(reviews),
        review_year().alias("review_year"),
        stars=FLOAT_STARS_MEAN,
    )
    category_products = materialize(
        join_categories(totals, products).select(
            *group_keys, "asin", "reviews", FLOAT_STARS_MEAN.value().alias("avg_stars")
        )
    )
    category_totals = category_products.groupBy(*group_keys).agg(
        F.sum("reviews").alias("category_reviews")
    )
    top_products = top_n_per_group(
        category_products, group_keys, [F.desc("reviews"), "asin"], top_n
    )
    return top_products.join(category_totals, group_keys).selectExpr(
        *group_keys,
        "position",
        "asin",
        "reviews AS num_reviews",
        "reviews / category_reviews AS share",
        "avg_stars",
    )


def category_seasonality(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each category's review count per calendar month, relative to its monthly average."""
    totals = aggregate_ratings(
        _filter_dated_reviews(reviews), F.month(review_date()).alias("month")
    )
    return (
        join_categories(totals, products)
        .groupBy("category")
        .agg(F.sum("reviews").alias("total"), sum_by_month("reviews").alias("months"))
        .select(
            "category",
            "total",
            F.posexplode("months").alias("month_index", "review_count"),
        )
        .selectExpr(
            "category",
            "month_index + 1 AS month_of_year",
            "review_count",
            "12 * review_count / total AS seasonal_index",
        )
    )


def sum_by_month(value_expr: str) -> Column:
    """Aggregate a SQL expression into an array of twelve sums by ``month``, 0 for empty months."""
    return F.array(
        *[
            F.expr(f"sum(IF(month = {month}, {value_expr}, 0))")
            for month in range(1, 13)
        ]
    )


def _filter_dated_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.where(review_date().isNotNull())


def _product_aggregates() -> list[Column]:
    return [
        F.count("*").alias("product_count"),
        F.sum(F.zeroifnull("reviews")).alias("review_count"),
        *FLOAT_STARS_MEAN.merged(),
    ]


def _path_prefixes(path: Column) -> Column:
    """Return the prefixes of a path up to its first null entry, each formatted as ``depth:path``.

    Strings are used because Spark takes quadratic time to deduplicate an array of structs.
    """
    null_flags = F.array_append(F.transform(path, lambda entry: entry.isNull()), True)
    non_null_prefix = F.slice(
        path, 1, F.array_position(null_flags, True).cast("int") - 1
    )
    return F.transform(
        non_null_prefix,
        lambda _, index: F.concat_ws(
            ":", index + 1, F.array_join(F.slice(path, 1, index + 1), PATH_SEPARATOR)
        ),
    )
