"""Test that ingestion never silently drops files or records, using synthetic corrupt files."""

import csv
import gzip
import io
import random

import pytest

from starsift.plans import files as jobs
from starsift.plans.results import results_from_folders
from starsift.sources.deliveries import LandingFolder, LandingTable
from starsift.sources.loaders import load_products
from tests import by_hand
from tests.support import (
    assert_same_rows,
    read_table,
    settings,
    source,
    to_tuples,
    write_files,
    write_tables,
)

JSON_LINES = b"".join(b'{"asin": "%d", "overall": 5}\n' % i for i in range(3))
CSV_WITH_UNESCAPED_QUOTES = 'asin,title,price\nA,TV 32" wide,1\nB,Hub,2\nC,Fan,3\nD,Tablet 7" slim,4\nE,2"" x,5\n'


@pytest.fixture(params=["table", "folder"])
def products_of(request, spark, tmp_path):
    """Return a loader for product CSV strings; files on disk are read in multiple splits."""

    def load(*contents: str) -> list[tuple]:
        files = [
            {"file_name": f"{i}.csv", "dataset": "products", "content": content}
            for i, content in enumerate(contents)
        ]
        delivery = LandingTable(source(spark, "source_files", files))
        if request.param == "folder":
            delivery = LandingFolder(spark, write_files(tmp_path / "landing", files))
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
            return to_tuples(load_products(delivery).select("asin", "title", "price"))

    return load


def test_quotes_inside_unquoted_fields_are_literal(products_of):
    rng = random.Random(1)
    fields = [
        '7"',
        'a"b"c"',
        "plain",
        '"a\nb"',
        '"\n"',
        '"x,""\n\n"",y"',
        '","',
        '"\n,5""\n"',
    ]
    mixed_csv = "asin,title,price\n" + "\n".join(
        ",".join(rng.choices(fields, k=3)) for _ in range(150)
    )
    records = [
        list(csv.reader(io.StringIO(text)))[1:]
        for text in (CSV_WITH_UNESCAPED_QUOTES, mixed_csv)
    ]
    assert len(records[0]) == 5
    assert_same_rows(
        products_of(CSV_WITH_UNESCAPED_QUOTES, mixed_csv), records[0] + records[1]
    )


def test_unclosed_quote_affects_only_its_own_record(products_of):
    valid_rows = [(f"P{i}", "plain", "1") for i in range(40)]
    rows = [
        ("A", '"never closed', "1"),
        *valid_rows,
        ("B", "two\nlines", "2"),
        ("C", '"last', "3"),
        *valid_rows,
    ]
    csv_records = [
        ",".join(f'"{field}"' if "\n" in field else field for field in row)
        for row in rows
    ]
    assert_same_rows(products_of("\n".join(["asin,title,price", *csv_records])), rows)


@pytest.mark.parametrize("name", ["r.jsonl", "r.json.gz", "dump", "dump.txt.gz"])
def test_reads_explicit_file_path_regardless_of_extension(spark, tmp_path, name):
    (tmp_path / name).write_bytes(
        gzip.compress(JSON_LINES) if name.endswith(".gz") else JSON_LINES
    )
    loaded_df = jobs.load_review_json(spark, folder=str(tmp_path / name))
    assert_same_rows(
        loaded_df.select("file_name", "asin"), [(name, asin) for asin in "012"]
    )


def test_preserves_numeric_literals_in_string_fields(spark, tmp_path):
    values = [
        "1e2",
        "1.50",
        "-0",
        "12345678901234567890.123",
        "1e999",
        '[1.0E1,{"k":"2.50"},0.10]',
    ]
    content = "\n".join(
        f'{{"x": "3.0 \\"", "asin": {value}, "overall": 4.50}}' for value in values
    )
    files = [{"file_name": "a.json", "dataset": "reviews", "content": content}]
    loaded_df = jobs.load_review_json(spark, write_tables(tmp_path, source_files=files))
    assert_same_rows(
        loaded_df.select("asin", "overall"), [(value, 4.5) for value in values]
    )


def test_inferred_columns_get_unique_names(spark, tmp_path):
    contents = {"a.csv": "Price,file_name,\n1,x,y\n", "b.csv": "price\n2.5\n"}
    files = [
        {"file_name": name, "dataset": None, "content": text}
        for name, text in contents.items()
    ]
    loaded_df = jobs.load_inferred_csv(
        spark, folder=write_files(tmp_path / "landing", files)
    )
    assert loaded_df.columns == ["file_name", "_2", "Price", "file_name_2", "price_2"]
    assert_same_rows(
        loaded_df, [("a.csv", "y", 1, "x", None), ("b.csv", None, None, None, 2.5)]
    )


def test_report_covers_every_landing_table_file(spark, data_dir):
    def compute_file_stats(file: dict) -> tuple:
        dataset = file["dataset"]
        content = file["content"]
        if dataset not in ("reviews", "products", "recommendations"):
            return "unknown_dataset", 0, 0, 0
        if content is None or not content.strip():
            return "unreadable" if content is None else "empty", 0, 0, 0
        if dataset == "reviews":
            rows = by_hand.parse_review_rows([file | {"file_name": ".json"}])
            asins = [row[1] for row in rows]
            corrupt_count = sum(row[-1] is not None for row in rows)
        else:
            rows = by_hand.parse_csv_rows(
                [file | {"file_name": ".csv"}], dataset, ["asin", "asins"]
            )
            exploded_asins = [
                asin for row in rows if row[2] is not None for asin in row[2].split(",")
            ]
            asins = (
                [row[1] for row in rows] if dataset == "products" else exploded_asins
            )
            corrupt_count = 0
        return "read", len(asins), corrupt_count, len(set(asins) - {None})

    files = read_table(data_dir, "source_files")
    expected = [
        (file["file_name"], file["dataset"], *compute_file_stats(file))
        for file in files
    ]
    assert_same_rows(jobs.load_source_delivery(spark, data_dir), expected)


def test_reports_skipped_and_partially_read_files(spark, store, tmp_path):
    rng = random.Random(1)
    large_jsonl = b"".join(
        b'{"asin": "%d"}\n' % rng.getrandbits(64) for _ in range(20_000)
    )
    files = {
        "reviews/any.name": (JSON_LINES, "read"),
        "reviews/packed.gz": (gzip.compress(JSON_LINES), "read"),
        "reviews/cut.gz": (gzip.compress(large_jsonl)[:-5000], "partly_read"),
        "reviews/fake.gz": (JSON_LINES, "unreadable"),
        "reviews/nothing": (b"", "empty"),
        "reviews/_b.json": (JSON_LINES, "skipped"),
        "reviews/day 1/.late/c.json": (JSON_LINES, "skipped"),
        "products/inches.txt": (CSV_WITH_UNESCAPED_QUOTES.encode(), "read"),
        "products/open": (b'asin\n"A\nB\n', "broken"),
        "products/goes on": (b'asin\n"A"B\n', "broken"),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    source_dirs = {name: str(tmp_path / name) for name in ("reviews", "products")}
    jobs.load_source_delivery(spark, output_dir=store.root.path, **source_dirs)
    report_df = store.read("delivery_report").selectExpr(
        "dataset || '/' || file_name", "status"
    )
    assert dict(to_tuples(report_df)) == {
        name: status for name, (_, status) in files.items()
    }
    profile_df = jobs.profile_source_files(spark, folder=source_dirs["reviews"])
    assert ("_b.json", False) in to_tuples(profile_df.select("file_name", "loaded"))


def test_delivery_without_valid_rows_leaves_tables_unchanged(
    spark, awkward_dir, store, tmp_path
):
    jobs.load_source_delivery(spark, awkward_dir, store.root.path)
    snapshots = {
        name: to_tuples(store.read(name))
        for name in ("reviews", "products", "recommendations")
    }
    unusable_files = [
        {"file_name": "a", "dataset": "reviews", "content": "not JSON"},
        {"file_name": "b", "dataset": "products", "content": "asin\n"},
    ]
    for data_dir in (
        awkward_dir,
        write_tables(tmp_path / "useless", source_files=unusable_files),
    ):
        jobs.load_source_delivery(spark, data_dir, store.root.path)
        for name, rows in snapshots.items():
            assert_same_rows(store.read(name), rows)


def test_main_job_rejects_source_without_usable_files(spark, store, tmp_path):
    folder = write_files(
        tmp_path / "in", [{"file_name": "r.txt", "dataset": None, "content": "{}"}]
    )
    with pytest.warns(UserWarning, match="skipped, such as r.txt"):
        with pytest.raises(ValueError, match="no usable rows"):
            results_from_folders(spark, folder, folder, folder, store.root.path)
    assert store.tables() == []
