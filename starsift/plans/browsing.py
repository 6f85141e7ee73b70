"""Jobs for browsing results: previews, filters, facets, rankings and chart data.

They apply the generic operators in ``starsift.operators.browsing`` to the result tables. Jobs with
a ``table`` argument only read that stored table, except that the scored reviews are first built
from ``data_dir`` if they are missing from the output directory.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators import browsing, sampling
from starsift.operators.brands import brand_stats
from starsift.operators.browsing import PREVIEW_ROWS, ColumnFilter
from starsift.operators.categories import category_stats
from starsift.operators.cleaning import is_complete_review
from starsift.operators.ordering import top_n_rows
from starsift.operators.results import RESULT_TABLES
from starsift.operators.scoring import (
    SentimentModel,
    get_branded_reviews,
    get_reviews_with_metrics,
    join_brands_to_totals,
    join_brands,
)
from starsift.operators.totals import aggregate_ratings
from starsift.operators.trends import (
    aggregate_by_month,
    build_period_report,
    aggregate_by_year,
)
from starsift.plans.sentiment import labelled_reviews, build_scored_reviews
from starsift.plans.votes import build_length_report
from starsift.sources.csv_export import export_csv, read_csv_export
from starsift.sources.store import TableStore
from starsift.sources.tables import SourceTables
from starsift.workspace import materialize_table

# Default filters: negative hardware reviews, battery reviews with votes, and selected years
# with very high or very low mean ratings.
HARDWARE_COMPLAINT_FILTERS = {
    "brand": ColumnFilter(pattern="a|e"),
    "review_text": ColumnFilter(pattern="battery|button|refund"),
    "predicted_sentiment": ColumnFilter(pattern="neg", values=("negative", "Unknown")),
    "vote_count": ColumnFilter(pattern="^[1-9]", values=(0, 1, 2, 3)),
    "overall": ColumnFilter(values=(1, 2, 5)),
}
BATTERY_SEARCH_PATTERNS = {
    "vote_count": "[1-9]",
    "brand": "",
    "review_text": "batter(y|ies)|charg|énorme",
}
YEARLY_FILTER_VALUES = {
    "review_year": ("2019", "2022", "2023"),
    "avg_stars": (1, 4.5, 5),
    "asin": (),
}

# Default export view of the scored reviews.
NEGATIVE_REVIEWS_VIEW = {
    "choices": {"predicted_sentiment": ("negative", "Unknown")},
    "patterns": {"brand": "a|e"},
    "columns": ("review_text", "asin", "overall", "vote_count"),
}

SOURCE_FACETS = {
    "reviews": (
        "asin",
        "reviewer_id",
        "review_text",
        "summary",
        "overall",
        "unix_review_time",
    ),
    "products": ("asin", "brand", "price", "categories"),
}


def preview_table(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("asin", "brand", "predicted_sentiment", "overall"),
    limit: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return the first ``limit`` scored reviews in key order.

    Every product with a brand and a complete review has a scored row, so only the first ``limit``
    such products are needed. Only their review texts are shuffled, and only the returned rows are
    labelled.
    """
    tables = SourceTables(spark, data_dir)
    reviewed_asins = (
        tables.reviews.where(is_complete_review()).select("asin").distinct()
    )
    branded_asins = tables.products.where("brand IS NOT NULL").select("asin").distinct()
    first_asins = (
        reviewed_asins.join(branded_asins, "asin").orderBy("asin").limit(limit)
    )
    candidates = tables.reviews.join(materialize_table(first_asins), "asin")
    reviews = join_brands(
        get_reviews_with_metrics(candidates), tables.products, candidates
    )
    page = browsing.preview(
        reviews, limit=limit, order=RESULT_TABLES["review_sentiment"].key
    )
    return SentimentModel(tables.lexicon).label(page).select("position", *columns)


def stratified_preview_sample(
    spark: SparkSession, data_dir: str, size: int = PREVIEW_ROWS
) -> DataFrame:
    """Return a deterministic sample of reviews, stratified by star class and year."""
    return sampling.stratified_sample(
        SourceTables(spark, data_dir).reviews, size
    ).select(
        "review_id", "asin", "overall", "star_class", "review_year", "stratum_size"
    )


def filter_values(
    spark: SparkSession,
    data_dir: str,
    allowed_values: Mapping[str, Collection] = YEARLY_FILTER_VALUES,
) -> DataFrame:
    """Filter the yearly report to rows that match the per-column ``allowed_values``."""
    tables = SourceTables(spark, data_dir)
    yearly = build_period_report(
        aggregate_by_year(tables.reviews), tables.products, "review_year"
    )
    return browsing.filter_values(yearly, allowed_values)


def filter_contains(
    spark: SparkSession,
    data_dir: str,
    patterns: Mapping[str, str] = BATTERY_SEARCH_PATTERNS,
) -> DataFrame:
    """Filter the cleaned, branded reviews by a case-insensitive regex per column."""
    tables = SourceTables(spark, data_dir)
    matches = browsing.filter_contains(
        get_branded_reviews(tables.reviews, tables.products), patterns
    )
    return matches.select(
        "review_id", "brand", "asin", "review_text", "vote_count", "overall"
    )


def faceted_filter(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    filters: Mapping[str, ColumnFilter] = HARDWARE_COMPLAINT_FILTERS,
    table: str = "review_sentiment",
) -> DataFrame:
    """Filter a stored table column by column, by regex or value list depending on cardinality."""
    return browsing.faceted_filter(
        _load_result_table(TableStore(spark, output_dir), table, data_dir), filters
    )


def column_facets(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    table: str = "review_sentiment",
) -> DataFrame:
    """Return the filter type and selectable values for each column of a stored table."""
    return browsing.column_facets(
        _load_result_table(TableStore(spark, output_dir), table, data_dir)
    )


def export_result_view(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    table: str = "review_sentiment",
    view: Mapping = NEGATIVE_REVIEWS_VIEW,
    export_dir: str | None = None,
) -> DataFrame:
    """Export a filtered view of a stored table as plain CSV, then read it back and return it.

    ``view`` accepts the optional keys ``choices``, ``patterns`` and ``columns``. Files are written
    to ``export_dir``, which defaults to ``csv-exports/<table>_view`` in the output directory.
    """
    store = TableStore(spark, output_dir)
    export_path = export_dir or store.export_folder(f"{table}_view")
    export_csv(
        browsing.view(_load_result_table(store, table, data_dir), **view), export_path
    )
    return read_csv_export(spark, export_path)


def approx_column_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count and filter type for each raw source column."""
    tables = SourceTables(spark, data_dir)
    review_facets, product_facets = (
        browsing.approx_column_facets(tables.read(table_name), columns).select(
            F.lit(table_name).alias("source"), "*"
        )
        for table_name, columns in SOURCE_FACETS.items()
    )
    return review_facets.unionByName(product_facets)


def value_counts(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("predicted_sentiment", "brand"),
) -> DataFrame:
    """Return bar chart data: scored review counts per value of each column, in descending order."""
    tables = SourceTables(spark, data_dir)
    review_cols = [name for name in columns if name not in ("asin", "brand")]
    counts = labelled_reviews(tables).groupBy("asin", *review_cols).count()
    return browsing.count_values(
        join_brands_to_totals(counts, tables.products), columns, weight="count"
    )


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pie chart data: the percentages of long and short reviews."""
    summary = build_length_report(SourceTables(spark, data_dir))
    return browsing.with_percent_of_total(summary.drop("avg_votes"), "review_count")


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line chart data: monthly metrics per product, numbered in chronological order."""
    tables = SourceTables(spark, data_dir)
    monthly = build_period_report(
        aggregate_by_month(tables.reviews), tables.products, "review_month"
    )
    return browsing.build_chart_series(
        monthly, "review_month", ["num_reviews", "avg_stars"], ["asin"]
    )


def top_brands_and_categories(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the top brands by review count and the top categories by mean rating."""
    tables = SourceTables(spark, data_dir)
    totals = aggregate_ratings(tables.reviews)

    def build_ranking(report: DataFrame, dimension: str, measure: str) -> DataFrame:
        return top_n_rows(
            report, [F.desc(measure), F.asc_nulls_last(dimension)], limit
        ).select(
            F.lit(dimension).alias("ranking"),
            "position",
            F.col(dimension).alias("name"),
            "review_count",
            "avg_stars",
            "avg_price",
        )

    top_brands = build_ranking(
        brand_stats(totals, tables.products), "brand", "review_count"
    )
    top_categories = build_ranking(
        category_stats(totals, tables.products), "category", "avg_stars"
    )
    return top_brands.unionByName(top_categories)


def _load_result_table(
    store: TableStore, table_name: str, data_dir: str | None
) -> DataFrame:
    if (
        table_name == "review_sentiment"
        and table_name not in store
        and data_dir is not None
    ):
        return store.publish(
            table_name, build_scored_reviews(SourceTables(store.spark, data_dir))
        )
    return store.read(table_name)
