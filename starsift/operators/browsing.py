"""Previews, filters and chart data for any table, always computed over the full table."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName, format_as_string, column, digest
from starsift.functions.statistics import estimate_distinct_count, distinct_sketch
from starsift.operators.ordering import top_n_rows, with_row_number
from starsift.operators.totals import aggregate_to_rows
from starsift.workspace import materialize

# The default preview size, and the maximum cardinality for filtering a column by a list of values.
PREVIEW_ROWS = 1000
MAX_CHOICES = 50

# Sketches of this size give exact distinct counts well beyond MAX_CHOICES.
FACET_SKETCH_BITS = 8

# Merging every map task's sketches would overload one task, so pre-merge them in this many groups.
SKETCH_MERGERS = 1024

DIGEST_BYTES = 32


@dataclass(frozen=True)
class ColumnFilter:
    """A filter that uses ``pattern`` on a high-cardinality column and ``values`` otherwise."""

    pattern: str = ""
    values: Collection = ()


def preview(
    table: DataFrame,
    columns: Sequence[str] | None = None,
    limit: int = PREVIEW_ROWS,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``position`` and ``columns`` for the first rows by ``order`` (default: all columns)."""
    top_rows = top_n_rows(table, _asc_nulls_last(order or table.columns), limit)
    return top_rows.select("position", *map(column, columns or table.columns))


def filter_values(table: DataFrame, choices: Mapping[str, Collection]) -> DataFrame:
    """Filter rows by a set of allowed values per column. An empty set means no filter.

    Values may also be given in the string form returned by ``column_facets``.
    """
    for name, values in choices.items():
        table = table.where(_matches_values(table, name, values))
    return table


def filter_contains(
    table: DataFrame, patterns: Mapping[str, str], *, literal: bool = False
) -> DataFrame:
    """Filter rows by a case-insensitive pattern search on each column's string form.

    Patterns are regular expressions unless ``literal`` is set. An empty pattern means no filter;
    nulls never match a non-empty pattern.
    """
    for name, pattern in patterns.items():
        table = table.where(
            _matches_pattern(table, name, re.escape(pattern) if literal else pattern)
        )
    return table


def view(
    table: DataFrame,
    choices: Mapping[str, Collection] | None = None,
    patterns: Mapping[str, str] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply value and pattern filters, then select ``columns``. Filters may use other columns."""
    filtered = filter_contains(filter_values(table, choices or {}), patterns or {})
    return filtered.select(*map(column, columns or table.columns))


def faceted_filter(table: DataFrame, filters: Mapping[str, ColumnFilter]) -> DataFrame:
    """Filter a stored table one column at a time, by pattern or by a list of values.

    The filter kind depends on the column's cardinality in the remaining rows. A single scan
    determines it for all columns by building distinct-count sketches for each combination of
    predicate results. Call ``column_facets`` on the result to get the remaining choices.
    """
    unknown = sorted(set(filters) - set(table.columns))
    if unknown:
        raise ValueError(f"The table has no columns {unknown}")
    filter_columns = [name for name in table.columns if name in filters]
    if not filter_columns:
        return table
    predicates, sketches = {}, []
    for i, name in enumerate(filter_columns):
        predicates[f"contains_{i}"] = _matches_pattern(
            table, name, filters[name].pattern
        )
        predicates[f"values_{i}"] = _matches_values(table, name, filters[name].values)
        sketches.append(distinct_sketch(name, FACET_SKETCH_BITS).alias(f"sketch_{i}"))
    match_flags = [
        predicate.eqNullSafe(True).alias(key) for key, predicate in predicates.items()
    ]
    remaining_groups = materialize(table.groupBy(*match_flags).agg(*sketches))

    for i in range(len(filter_columns)):
        distinct_count = estimate_distinct_count(f"sketch_{i}")
        predicate_name = (
            f"{remaining_groups.agg(_filter_kind(distinct_count)).first()[0]}_{i}"
        )
        remaining_groups, table = remaining_groups.where(predicate_name), table.where(
            predicates[predicate_name]
        )
    return table


def column_facets(table: DataFrame) -> DataFrame:
    """Return the exact distinct count, filter kind and choices for each column of a stored table.

    The first scan counts distinct values; the second collects them for low-cardinality columns only.
    """
    # Hash long values before the shuffle. Unhashed values are too short to collide with a digest.
    value = F.col("value").cast("binary")
    key = F.when(F.octet_length(value) < DIGEST_BYTES, value).otherwise(digest(value))
    distinct_values = (
        _unpivot_columns(table, table.columns).select("column_name", key).distinct()
    )
    distinct_counts = dict(distinct_values.groupBy("column_name").count().collect())

    def build_facet(name: str) -> Column:
        count = F.lit(distinct_counts.get(name, 0)).cast("bigint")
        choices = F.lit(None).cast("array<string>")
        if distinct_counts.get(name, 0) <= MAX_CHOICES:
            data_type = table.schema[name].dataType
            sorted_values = F.sort_array(F.collect_set(column(name)))
            choices = F.array_distinct(
                F.transform(sorted_values, lambda v: format_as_string(v, data_type))
            )
        return F.struct(
            F.lit(name).alias("column_name"),
            count.alias("distinct_count"),
            _filter_kind(count),
            choices.alias("choices"),
        )

    return aggregate_to_rows(table, map(build_facet, table.columns))


def approx_column_facets(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, approximate distinct count and filter kind in one scan.

    Small distinct counts are exact, so the filter kind is correct even near the threshold.
    """
    partial_aggregates = table.groupBy(F.spark_partition_id() % SKETCH_MERGERS).agg(
        *[F.count(column(name)).alias(f"filled_{i}") for i, name in enumerate(columns)],
        *[distinct_sketch(name).alias(f"sketch_{i}") for i, name in enumerate(columns)],
    )
    facets = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.zeroifnull(F.sum(f"filled_{i}")).alias("filled_count"),
            estimate_distinct_count(f"sketch_{i}").alias("approx_distinct"),
        )
        for i, name in enumerate(columns)
    ]
    return aggregate_to_rows(partial_aggregates, facets).select(
        "*", _filter_kind("approx_distinct")
    )


def count_values(
    table: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count each non-null value in the given columns, ranked by descending frequency per column.

    For a pre-aggregated table, ``weight`` names the column that holds the row counts.
    """
    by_value = _unpivot_columns(table, columns, weight).groupBy("column_name", "value")
    counts = by_value.agg(F.sum("_weight").alias("count"))
    ranked = with_row_number(counts, ["column_name", F.desc("count"), "value"])
    # Row numbers are global, so subtract each column's starting offset to rank within the column.
    offsets = ranked.groupBy("column_name").agg(F.min("position").alias("start"))
    return ranked.join(F.broadcast(offsets), "column_name").selectExpr(
        "column_name", "value", "count AS row_count", "position - start + 1 AS position"
    )


def with_percent_of_total(df: DataFrame, count_col: str) -> DataFrame:
    """Add each row's ``percent_of_total`` of ``count_col``, rounded half up to one decimal place."""
    df = materialize(df)
    total = df.select(F.nullif(F.sum(column(count_col)), F.lit(0))).scalar()
    half_tenths = F.call_function("div", column(count_col) * 2000, total)
    return df.withColumn("percent_of_total", F.ceil(half_tenths / 2) / 10)


def build_chart_series(
    table: DataFrame, label: str, measures: Sequence[str], series: Sequence[str] = ()
) -> DataFrame:
    """Return one chart point per row, numbered by ``label`` and then ``series``, with nulls last."""
    points = table.select(*map(column, [label, *series, *measures]))
    numbered = with_row_number(points, _asc_nulls_last(points.columns))
    return numbered.select("position", *map(column, points.columns))


def _asc_nulls_last(names: Sequence[str]) -> list[Column]:
    return [column(name).asc_nulls_last() for name in names]


def _column_as_string(table: DataFrame, name: str) -> Column:
    return format_as_string(name, table.schema[name].dataType)


def _matches_values(table: DataFrame, name: str, values: Collection) -> Column:
    data_type = table.schema[name].dataType
    typed_values = [
        F.lit(v).try_cast(data_type) if isinstance(v, str) else v for v in values
    ]
    return column(name).isin(typed_values) if typed_values else F.lit(True)


def _matches_pattern(table: DataFrame, name: str, pattern: str) -> Column:
    return (
        _column_as_string(table, name).rlike(f"(?iU){pattern}")
        if pattern
        else F.lit(True)
    )


def _unpivot_columns(
    table: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Unpivot to one row of ``column_name``, string ``value`` and ``_weight`` per non-null cell."""
    weights = (F.lit(1) if weight is None else column(weight)).alias("_weight")
    stringified = table.select(
        weights, *[_column_as_string(table, name).alias(name) for name in columns]
    )
    return stringified.unpivot("_weight", None, "column_name", "value").where(
        "value IS NOT NULL"
    )


def _filter_kind(distinct_count: ColumnOrName) -> Column:
    kind = F.when(column(distinct_count) > MAX_CHOICES, "contains").otherwise("values")
    return kind.alias("filter_kind")
