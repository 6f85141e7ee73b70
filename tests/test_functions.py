"""Boundary and edge case tests for the row-level functions."""

import math
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from starsift.functions import catalogue, columns, periods, reviews, text
from starsift.functions.means import ExactMean
from starsift.functions.statistics import pearson_correlation
from tests import by_hand
from tests.support import assert_same_rows, create_dataframe, to_tuples

NAN = math.nan

RULE_CASES = {
    "star class": (
        reviews.star_class,
        "double",
        {1: "Negative", 2: "Negative", 2.5: "Positive", 3: "Neutral"}
        | dict.fromkeys([0, NAN, None], "Positive"),
    ),
    "strict star class": (
        lambda value: reviews.star_class(value, strict=True),
        "double",
        {2: "Negative", 2.5: None, 4: "Positive", 10: None, NAN: None, None: None},
    ),
    "sentiment index": (
        reviews.sentiment_index,
        "string",
        {
            "negative": 0,
            "Negative": 0,
            "neutral": 1,
            "positive": 2,
            "Unknown": 2,
            None: 2,
        },
    ),
    "strict sentiment index": (
        lambda value: reviews.sentiment_index(value, strict=True),
        "string",
        {"Neutral": 1, "Positive": 2, "Unknown": None},
    ),
    "text label": (
        reviews.text_label,
        "bigint",
        {-1: "negative", 0: "positive", None: "Unknown"},
    ),
    "votes": (
        reviews.vote_count,
        "array<bigint>",
        {
            (2, 5): 5,
            (2,): None,
            (): None,
            (1, None): None,
            (0, 2**31): None,
            None: None,
        },
    ),
    "length category": (
        reviews.length_category,
        "int",
        {500: "Short", 501: "Long", None: "Short"},
    ),
    "strict price": (
        catalogue.strict_price,
        "string",
        {
            "12": 12,
            "12.": 12,
            "12.50": 12.5,
            ".5": None,
            "-3": None,
            "1e3": None,
            "5\n": None,
        },
    ),
    "lenient price": (
        catalogue.lenient_price,
        "string",
        {
            ".5": 0.5,
            " -3 ": -3,
            "1e3": 1000,
            "$5": None,
            "1,200": None,
            "5f": None,
            "1e999": None,
        },
    ),
    "price tier": (
        catalogue.price_tier,
        "double",
        {49.99: "Low", 50: "Medium", 150: "Medium", 150.01: "High", None: None},
    ),
    "category entries": (
        catalogue.category_entries,
        "string",
        {
            """[['A', "Kid's"], ['A', null]]""": ["A", "Kid's", "A", None],
            r"[['It\'s', 'a\tb']]": ["It's", "a\tb"],
            str([["name"] * 20] * 2000): ["name"] * 40_000,
            "[]": [],
            **dict.fromkeys(
                ["['A']", "[['A'", "[['A'], null]", "[[1]]", "[['A']] x", r"[['\xe9']]"]
            ),
        },
    ),
    "listed ids": (
        catalogue.listed_ids,
        "string",
        {"A, B,": ["A", " B", ""], None: None},
    ),
    "tidy ids": (
        lambda value: catalogue.listed_ids(value, normalize=True),
        "string",
        {"A, B C ,,A,a": ["A", "B C", "a"], " ": []},
    ),
    "answer": (
        catalogue.recommends,
        "string",
        {" TRUE": True, "False": False, "maybe": None},
    ),
    "month": (
        lambda value: periods.review_month(periods.review_date(value)),
        "bigint",
        {
            1388534400: "2014-01",
            -1: "1969-12",
            -62135596800: "0001-01",
            -62135596801: None,
        },
    ),
    "local month": (
        lambda value: periods.review_month(
            periods.review_date(value, "America/New_York")
        ),
        "bigint",
        {1388534400: "2013-12", 2**63 - 1: None},
    ),
    "first or default": (
        columns.first_or_default,
        "array<string>",
        {("negative", "x"): "negative", (): "Unknown", None: "Unknown"},
    ),
    "double as text": (
        lambda value: columns.format_as_string(value, DoubleType()),
        "double",
        {
            -0.0: "0.0",
            5: "5.0",
            2.5: "2.5",
            1e7: "10000000.0",
            1.5e-7: "0.00000015",
            None: None,
        },
    ),
}


@pytest.mark.parametrize("name", RULE_CASES)
def test_rule_handles_edge_cases(spark, name):
    rule, data_type, cases = RULE_CASES[name]
    df = create_dataframe(spark, f"value {data_type}", [(value,) for value in cases])
    assert [result for (result,) in to_tuples(df.select(rule("value")))] == list(
        cases.values()
    )


def test_exact_mean_matches_decimal_rounding_across_partitions(spark):
    groups = [
        ["4.1", "4.35"],
        ["-4.1", "-4.35"],
        ["1.005"] * 999,
        ["4"] * 31 + ["5"] * 9,
        ["0.1", "0.2", "2.5", "0.02"],
        ["4.224999999999", "4.225"],
        ["123456789.125"],
    ]
    rows = [
        (key, float(value)) for key, values in enumerate(groups) for value in values
    ]
    rows += [
        (0, NAN),
        (0, None),
        (90, None),
        (91, 1e300),
        (91, 0.1),
        (92, math.inf),
        (92, 0.1),
    ]
    mean = ExactMean("v")
    by_partition = create_dataframe(spark, "key int, v double", rows).groupBy(
        "key", F.spark_partition_id()
    )
    merged_df = (
        by_partition.agg(*mean.totals("v", weight="3"))
        .groupBy("key")
        .agg(*mean.merged())
    )

    def compute_decimal_mean(values: list[str]) -> float:
        average = sum(map(Decimal, values)) / len(values)
        return float(average.quantize(Decimal("0.01"), ROUND_HALF_UP))

    expected = [
        *enumerate(map(compute_decimal_mean, groups)),
        (90, None),
        (91, 5e299),
        (92, math.inf),
    ]
    assert_same_rows(merged_df.select("key", mean.rounded(2)), expected, 1e-15)


def test_correlation_with_a_constant_is_null(spark):
    df = spark.range(0, 490, numPartitions=10).withColumn("constant", F.lit(0.1))
    result_df = df.agg(
        pearson_correlation("id", "constant"), pearson_correlation("id", -F.col("id"))
    )
    assert_same_rows(result_df, [(None, -1.0)])


TEXT_FRAGMENTS = ["not", "No", "nothing", "good", "ΟΣ", *"  .,'_\né½😀İ"]
TEXTS = st.lists(st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))


@hypothesis_settings(max_examples=300, deadline=None, database=None)
@given(TEXTS, st.sampled_from([pa.string(), pa.large_string()]))
def test_batch_tokenization_matches_per_row_tokenization(texts, data_type):
    batch = pa.array(["not", *texts], data_type)[1:]
    features = text.split_features(batch).lists().to_pylist()
    assert list(map(sorted, features)) == [
        sorted(by_hand.features(value)) for value in texts
    ]
    assert text.split_words(batch).lists().to_pylist() == list(
        map(by_hand.words, texts)
    )
