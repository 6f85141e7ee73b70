"""Build, publish and describe the eight result tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName
from starsift.operators.brands import brand_stats
from starsift.operators.categories import category_stats
from starsift.operators.cleaning import (
    FIRST_LISTING_ORDER,
    FIRST_REVIEW_ORDER,
    clean_products,
)
from starsift.operators.comparison import summarize_changes, diff_tables
from starsift.operators.reception import (
    answer_totals,
    price_tier_ratings,
    sentiment_by_answer,
    sentiment_totals,
)
from starsift.operators.scoring import SCORED_COLUMNS, SentimentModel, scored_reviews
from starsift.operators.totals import FLOAT_STARS_MEAN, roll_up
from starsift.operators.trends import (
    aggregate_by_month,
    months_to_years,
    build_period_report,
)
from starsift.operators.votes import summarise_length_totals, aggregate_by_length
from starsift.sources.csv_export import export_csv
from starsift.sources.store import TableStore
from starsift.workspace import materialize, run_concurrently


@dataclass(frozen=True)
class ResultTable:
    """Result table metadata: a description, key columns and the column summed as a control total.

    ``long_texts`` lists wide key columns that should only be shuffled when necessary.
    """

    description: str
    key: tuple[str, ...]
    control_total: str
    long_texts: tuple[str, ...] = ()


RESULT_TABLES = {
    "review_sentiment": ResultTable(
        "Every clean review with its brand, text sentiment, votes, length and stars.",
        key=("asin", "brand", "review_text"),
        control_total="sentiment_index",
        long_texts=("review_text",),
    ),
    "df_price_rating": ResultTable(
        "Mean stars per price tier, to show whether dearer products rate better.",
        key=("price_tier",),
        control_total="avg_rating",
    ),
    "review_length_summary": ResultTable(
        "Mean votes and number of the long and of the short reviews.",
        key=("length_category",),
        control_total="review_count",
    ),
    "df_recommend_sentiment": ResultTable(
        "Mean review sentiment and votes of the products behind each recommendation answer.",
        key=("recommendation",),
        control_total="count",
    ),
    "brand_stats": ResultTable(
        "Reviews, mean stars and mean price of each known brand.",
        key=("brand",),
        control_total="review_count",
    ),
    "category_stats": ResultTable(
        "Reviews, mean stars and mean price of each rated category.",
        key=("category",),
        control_total="review_count",
    ),
    "monthly_reviews": ResultTable(
        "Reviews and mean stars of each product, month by month.",
        key=("asin", "review_month"),
        control_total="num_reviews",
    ),
    "yearly_reviews": ResultTable(
        "Reviews and mean stars of each product, year by year.",
        key=("asin", "review_year"),
        control_total="num_reviews",
    ),
}


def publish_results(
    store: TableStore,
    reviews: DataFrame,
    products: DataFrame,
    answers: DataFrame,
    model: SentimentModel,
    prefer_review: Sequence[ColumnOrName] = FIRST_REVIEW_ORDER,
    prefer_listing: Sequence[ColumnOrName] = FIRST_LISTING_ORDER,
    *,
    compress_csv: bool = False,
) -> None:
    """Overwrite the eight result tables and the CSV export of the scored reviews.

    Reviews are scanned without the text column for the monthly totals, which feed four tables and
    identify skewed product keys. They are scanned with the text for the scored table, and one pass
    over that stored table feeds the other three. Each table is replaced atomically, so an
    interrupted run can simply be retried.
    """
    monthly_totals = materialize(aggregate_by_month(reviews))
    product_totals = materialize(roll_up(monthly_totals))

    def publish_from_clean_sources() -> None:
        review_counts = product_totals.select("asin", F.col("reviews").alias("count"))
        scored = scored_reviews(reviews, products, model, prefer_review, review_counts)
        scored = store.publish("review_sentiment", scored)
        export_dir = store.export_folder("review_sentiment")
        run_concurrently(
            store.spark,
            lambda: export_csv(scored, export_dir, compress=compress_csv),
            lambda: publish_from_scored_table(scored),
        )

    def publish_from_scored_table(scored: DataFrame) -> None:
        aggregate_with_stars = partial(sentiment_totals, stars=FLOAT_STARS_MEAN)
        length_totals = materialize(
            aggregate_by_length(scored, totals=aggregate_with_stars)
        )
        listings = clean_products(products, prefer_listing)
        store.publish_all(
            {
                "df_price_rating": price_tier_ratings(length_totals, listings),
                "review_length_summary": summarise_length_totals(length_totals),
                "df_recommend_sentiment": sentiment_by_answer(
                    length_totals, answer_totals(answers)
                ),
            }
        )

    def publish_from_raw_sources() -> None:
        store.publish_all(
            {
                "brand_stats": brand_stats(product_totals, products),
                "category_stats": category_stats(product_totals, products),
                **build_period_tables(monthly_totals, products),
            }
        )

    run_concurrently(store.spark, publish_from_clean_sources, publish_from_raw_sources)


def relabel_scored_reviews(
    store: TableStore,
    answers: DataFrame,
    model: SentimentModel,
    *,
    compress_csv: bool = False,
) -> DataFrame:
    """Relabel the stored scored reviews and overwrite the two tables that depend on labels.

    Returns the review count and mean rating by brand, old label and new label. The new scored table
    is written once, and all other outputs are derived from its files. It is committed last, so
    retrying an interrupted run still reads the old labels and returns the same report.
    """
    stored = store.read("review_sentiment").withColumnRenamed(
        "predicted_sentiment", "old_label"
    )
    labelled = model.label(stored).select(*SCORED_COLUMNS, "old_label")
    with store.publishing("review_sentiment", labelled, "old_label") as relabelled:
        scored = relabelled.select(*SCORED_COLUMNS)
        answer_report = sentiment_by_answer(
            sentiment_totals(scored), answer_totals(answers)
        )
        store.publish("df_recommend_sentiment", answer_report)
        export_csv(
            scored, store.export_folder("review_sentiment"), compress=compress_csv
        )
    label_transitions = relabelled.groupBy(
        "brand", "old_label", F.col("predicted_sentiment").alias("new_label")
    )
    return label_transitions.agg(
        F.count("*").alias("review_count"), F.avg("overall").alias("avg_stars")
    )


def compare_results(
    old_store: TableStore, new_store: TableStore, output: TableStore
) -> DataFrame:
    """Publish each result table's row-level diff as ``<table>_changes`` and return change counts."""

    def compare_table(name: str) -> DataFrame:
        new_df = new_store.read(name)
        spec = RESULT_TABLES[name]
        changes = diff_tables(old_store.read(name), new_df, spec.key, spec.long_texts)
        summary = summarize_changes(
            output.publish(f"{name}_changes", changes), new_df.count()
        )
        return summary.select(F.lit(name).alias("table_name"), "*")

    return _union_by_name(
        run_concurrently(
            output.spark, *[partial(compare_table, name) for name in RESULT_TABLES]
        )
    )


def build_period_tables(
    monthly_totals: DataFrame, products: DataFrame
) -> dict[str, DataFrame]:
    """Build the monthly and yearly tables, keyed by name, from materialized monthly totals."""
    return {
        "monthly_reviews": build_period_report(
            monthly_totals, products, "review_month"
        ),
        "yearly_reviews": build_period_report(
            months_to_years(monthly_totals), products, "review_year"
        ),
    }


def compute_control_totals(store: TableStore) -> DataFrame:
    """Read back each stored result table and compute its row count and control total."""
    return _union_by_name(
        store.read(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(RESULT_TABLES[name].control_total))
            .cast("double")
            .alias("total"),
        )
        for name in store.tables()
        if name in RESULT_TABLES
    )


def describe_tables(store: TableStore) -> DataFrame:
    """Return one row per column of each stored table, with the table's row count and description."""

    def describe_table(name: str) -> DataFrame:
        df = store.read(name)
        spec = RESULT_TABLES.get(name)
        columns = [
            F.struct(*map(F.lit, (pos, *field)))
            for pos, field in enumerate(df.dtypes, 1)
        ]
        return df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.inline(F.array(*columns)).alias("position", "column_name", "data_type"),
            "row_count",
            F.lit(spec.description if spec else None)
            .cast("string")
            .alias("description"),
        )

    return _union_by_name(map(describe_table, store.tables()))


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    dfs = list(dfs)
    if not dfs:
        raise LookupError("No tables have been published here")
    return reduce(DataFrame.unionByName, dfs)
