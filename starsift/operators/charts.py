"""Data for the default chart of each result table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.browsing import (
    build_chart_series,
    with_percent_of_total,
    count_values,
)
from starsift.sources.store import TableStore


@dataclass(frozen=True)
class Chart:
    """A chart of ``measures`` by ``label``, or of label frequencies if no measures are given."""

    kind: str
    label: str
    measures: tuple[str, ...] = ()
    series: str | None = None


CHARTS = {
    "review_sentiment": Chart("bar", "predicted_sentiment"),
    "df_price_rating": Chart("bar", "price_tier", ("avg_rating",)),
    "review_length_summary": Chart("pie", "length_category", ("review_count",)),
    "df_recommend_sentiment": Chart("bar", "recommendation", ("avg_sentiment",)),
    "brand_stats": Chart("bar", "brand", ("review_count", "avg_stars")),
    "category_stats": Chart("bar", "category", ("review_count", "avg_stars")),
    "monthly_reviews": Chart(
        "line", "review_month", ("num_reviews", "avg_stars"), series="asin"
    ),
    "yearly_reviews": Chart(
        "line", "review_year", ("num_reviews", "avg_stars"), series="asin"
    ),
}


def chart_points(store: TableStore, name: str) -> DataFrame:
    """Return a stored table's chart data, one row per point and measure. Pie values are percentages."""
    chart, table = CHARTS[name], store.read(name)
    measures = chart.measures
    if chart.kind == "pie":
        table, measures = with_percent_of_total(table, *measures), ("percent_of_total",)
    if measures:
        points = build_chart_series(
            table, chart.label, measures, [chart.series] if chart.series else []
        )
    else:
        points = count_values(table, [chart.label]).withColumnRenamed(
            "value", chart.label
        )
        measures = ("row_count",)
    id_columns = [
        F.lit(name).alias("table_name"),
        F.lit(chart.kind).alias("chart"),
        F.col("position"),
        F.col(chart.label).alias("label"),
        (F.col(chart.series) if chart.series else F.lit(None))
        .cast("string")
        .alias("series"),
    ]
    value_columns = [
        F.col(measure).cast("double").alias(measure) for measure in measures
    ]
    return points.unpivot(id_columns, value_columns, "measure", "value")
