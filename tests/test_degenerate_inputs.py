"""Test that jobs handle empty tables, all-null rows and extreme values of each data type."""

import math
from datetime import datetime

import pytest

from starsift.jobs import discover_jobs
from tests.support import write_tables

JOBS = [
    name for name, job in discover_jobs().items() if "data_dir" in job.__annotations__
]

EMPTY_INPUT_ROW_COUNTS = {
    "approx_column_facets": 10,
    "brand_price_rating_correlation": 1,
    "column_facets": 8,
    "compare_result_runs": 8,
    "describe_results": 33,
    "profile_source_tables": 20,
    "publish_all_results": 8,
    "results_from_files": 8,
    "validate_sources": 12,
    "vote_rank_correlations": 2,
    "vote_regression": 4,
}


@pytest.fixture(scope="module")
def extreme_dir(spark, tmp_path_factory) -> str:
    ratings = [
        math.inf,
        -math.inf,
        1.7e308,
        -1.7e308,
        5e-324,
        -0.0,
        1e22,
        999_999_999.99999,
        1,
        5,
    ]
    integers = [
        -(2**63),
        2**63 - 1,
        -(2**31),
        2**31 - 1,
        1_650_000_000,
        1_660_000_000,
        0,
    ]
    prices = [
        "9" * 400,
        "1e308",
        "-1e308",
        "1e-400",
        "1e99999999999",
        "0." + "0" * 50 + "1",
        "0",
    ]
    reviews = [
        {
            "asin": str(n % 7 if n % 2 else n % 10),
            "reviewer_id": str(n % 3),
            "review_text": f"the text {n}",
            "overall": ratings[n % 10],
            "helpful": [0, integers[n % 7]],
            "unix_review_time": integers[n // 10 % 7],
            "loaded_at": [datetime.min, datetime.max][n % 2],
        }
        for n in range(700)
    ]
    products = [
        {
            "asin": str(n),
            "brand": str(n % 8),
            "price": prices[n % 7],
            "categories": f"[['{n % 4}']]",
        }
        for n in range(10)
    ]
    return write_tables(
        tmp_path_factory.mktemp("extreme"),
        reviews=[*reviews, {}],
        products=[*products, {}],
        recommendations=[{"asins": "1,2", "do_recommend": "TRUE"}, {}],
        source_files=[
            {"file_name": ""},
            {"file_name": "deep.json", "content": "[" * 5000},
        ],
        sentiment_lexicon=[
            {"feature": word, "weight": -(2**63)} for word in ("the", "text")
        ],
    )


@pytest.fixture(scope="module")
def on_empty_tables(run_jobs, empty_dir):
    return run_jobs(empty_dir)


@pytest.fixture(scope="module")
def on_extreme_values(run_jobs, extreme_dir):
    return run_jobs(extreme_dir)


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(on_empty_tables, name):
    assert len(on_empty_tables[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", JOBS)
def test_extreme_values(on_extreme_values, on_empty_tables, name):
    expected_columns = on_empty_tables[name].result().column_names
    assert on_extreme_values[name].result().column_names == expected_columns
