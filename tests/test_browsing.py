"""Test filters, facets, previews and row numbering on arbitrary schemas."""

import pytest
from pyspark.sql import functions as F

from starsift.operators import browsing
from starsift.operators.browsing import ColumnFilter
from starsift.operators.ordering import (
    top_n_per_group,
    with_row_number,
    with_running_total,
)
from tests.support import assert_same_rows, create_dataframe, settings, to_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def table(spark):
    rows = [("a.c", 1), ("ABC", 2), ("ÉTÉ", 10), (None, None)]
    return create_dataframe(spark, "`dotted.name` string, n int", rows)


@pytest.mark.parametrize(
    ("pattern", "literal", "kept"),
    [
        ("a.c", False, [1, 2]),
        ("A.C", True, [1]),
        ("été", False, [10]),
        ("n", False, []),
    ],
)
def test_patterns_ignore_case_and_never_match_null(table, pattern, literal, kept):
    filtered_df = browsing.filter_contains(
        table, {"dotted.name": pattern}, literal=literal
    )
    assert sorted(row.n for row in filtered_df.collect()) == kept


def test_empty_filters_keep_every_row(table):
    assert browsing.filter_contains(table, {"n": ""}).count() == 4
    assert browsing.filter_values(table, {"n": []}).count() == 4


def test_value_filter_accepts_typed_and_string_values(table):
    filtered_df = browsing.filter_values(table, {"n": [1, "10", "many", 2.5]})
    assert sorted(row.n for row in filtered_df.collect()) == [1, 10]


@pytest.mark.parametrize(("values", "kept"), [(50, [7]), (51, [44])])
def test_filter_kind_changes_above_fifty_distinct_values(spark, values, kept):
    df = spark.range(values).union(create_dataframe(spark, "id bigint", [(None,)]))
    filtered_df = browsing.faceted_filter(df, {"id": ColumnFilter("44", [7])})
    assert [row.id for row in filtered_df.collect()] == kept
    facet = browsing.column_facets(df).first()
    assert facet.choices == (list(map(str, range(50))) if values == 50 else None)


def test_filter_kind_depends_on_preceding_filters(spark):
    df = spark.range(100).selectExpr("id % 2 AS parity", "id")
    filters = {"id": ColumnFilter("^9.", [3, 4]), "parity": ColumnFilter(values=[1])}
    assert to_tuples(browsing.faceted_filter(df, filters)) == [(1, 3)]


def test_rejects_filter_on_missing_column(table):
    with pytest.raises(ValueError, match="typo"):
        browsing.faceted_filter(table, {"typo": ColumnFilter("a")})


def test_supports_dotted_column_names(table):
    column = "dotted.name"
    assert to_tuples(browsing.preview(table, [column], 2)) == [(1, "ABC"), (2, "a.c")]
    assert browsing.column_facets(table).first().choices == ["ABC", "a.c", "ÉTÉ"]
    assert (column, "ABC", 1, 1) in to_tuples(browsing.count_values(table, [column]))
    assert (4, None, None) in to_tuples(
        browsing.build_chart_series(table, column, ["n"])
    )


def test_high_cardinality_facet_has_no_choices(spark):
    assert to_tuples(browsing.column_facets(spark.range(60))) == [
        ("id", 60, "contains", None)
    ]


def test_percentages_round_half_up(spark):
    counts_df = create_dataframe(spark, "n bigint", [(1,), (15,)])
    assert_same_rows(
        browsing.with_percent_of_total(counts_df, "n"), [(1, 6.3), (15, 93.8)], 0
    )


def test_row_numbers_and_running_totals_span_partitions(spark):
    unsorted_df = spark.range(1000).selectExpr("id * 337 % 1000 AS n")
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = with_row_number(unsorted_df, [F.desc("n")])
        totals_df = with_running_total(unsorted_df, ["n"], "n")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_same_rows(numbered_df, [(n, 1000 - n) for n in range(1000)])
    assert_same_rows(totals_df, [(n, sum(range(n)), 499_500) for n in range(1000)])


def test_top_n_per_group_is_exact_for_large_n(spark):
    df = spark.range(9000).selectExpr("id % 2 AS parity", "id")
    expected = [(n % 2, n, n // 2 + 1) for n in range(3000)]
    assert_same_rows(top_n_per_group(df, ["parity"], ["id"], 1500), expected)
