"""Tests for raw file loading and profiling, using Python's CSV and JSON parsers as a reference."""

import random
import re
from collections import Counter, defaultdict
from datetime import date

import duckdb
import pytest
from pyspark.sql import functions as F

from starsift.plans import files as jobs
from starsift.plans.votes import star_rating_analysis_of_files
from starsift.sources.csv_export import export_csv, read_csv_export
from starsift.sources.deliveries import LandingFolder, LandingTable
from starsift.sources.loaders import load_products
from starsift.sources.store import TableStore
from tests import by_hand
from tests.support import (
    assert_same_rows,
    create_dataframe,
    read_table,
    settings,
    source,
    to_tuples,
    write_files,
    write_tables,
)


@pytest.fixture(params=["table", "folder"])
def delivered(request, data_dir, tmp_path):
    """Provide a factory that returns the source files and the job arguments to read them."""

    def prepare_source(dataset: str | None = None) -> tuple[list[dict], dict]:
        files = read_table(data_dir, "source_files")
        if request.param == "table":
            return files, {"data_dir": data_dir}
        return files, {"folder": write_files(tmp_path / "landing", files, dataset)}

    return prepare_source


def test_review_json_applies_schema_and_keeps_corrupt_records(spark, delivered):
    files, job_kwargs = delivered("reviews")
    assert_same_rows(
        jobs.load_review_json(spark, **job_kwargs), by_hand.parse_review_rows(files)
    )


def test_product_csv_uses_per_file_headers(spark, delivered):
    files, job_kwargs = delivered("products")
    expected = by_hand.parse_csv_rows(files, "products", by_hand.PRODUCT_COLUMNS)
    assert_same_rows(jobs.load_product_csv(spark, **job_kwargs), expected)


def test_recommendation_csv_explodes_asins(spark, delivered):
    files, job_kwargs = delivered("recommendations")
    records = by_hand.parse_csv_rows(
        files, "recommendations", ["asins", "reviews.doRecommend"]
    )
    expected = [
        (file_name, asins, asin, do_recommend)
        for file_name, asins, do_recommend in records
        if asins is not None
        for asin in asins.split(",")
    ]
    assert_same_rows(jobs.load_recommendation_csv(spark, **job_kwargs), expected)


def test_every_file_is_profiled(spark, delivered):
    def profile_file(file: dict) -> tuple:
        name = file["file_name"]
        file_format = {"csv": "csv", "json": "json"}.get(name.rpartition(".")[2])
        if file_format is None or not (file["content"] or "").strip():
            return name, file_format, False, None, None, None
        if file_format == "csv":
            columns, rows = by_hand.parse_csv_file(file)
        else:
            rows = by_hand.lines(file)
            columns = sorted(
                {key for line in rows for key in by_hand.parse_json_object(line) or {}}
            )
        return name, file_format, True, len(rows), len(columns), columns

    files, job_kwargs = delivered()
    assert_same_rows(
        jobs.profile_source_files(spark, **job_kwargs), map(profile_file, files)
    )


def count_fields(data_dir: str) -> list[tuple]:
    type_names = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    occurrences = defaultdict(list)
    for file in by_hand.filter_readable_files(
        read_table(data_dir, "source_files"), ".json", "reviews"
    ):
        for line in by_hand.lines(file):
            record = by_hand.parse_json_object(line)
            for key, value in (
                {"_corrupt_record": line} if record is None else record
            ).items():
                occurrences[key, type_names.get(type(value), "number")].append(
                    file["file_name"]
                )
    return [
        (*key, len(file_names), len(set(file_names)))
        for key, file_names in occurrences.items()
    ]


def test_json_fields_are_counted_by_type(spark, data_dir):
    assert_same_rows(jobs.infer_json_fields(spark, data_dir), count_fields(data_dir))


def test_mutated_json_lines_match_standard_parser(spark, tmp_path):
    # The record and its mutations are synthetic.
    line = r'{"asin":"a\n","helpful":[1,null],"x":{"y":["t"]},"overall":4.5,"summary":"b:"}'
    mutated = {
        line[:offset] + inserted + line[offset + num_removed :]
        for offset in range(len(line) + 1)
        for inserted in ["", *'"\\{}[],: \t0-x']
        for num_removed in (0, 1, len(line))
    }
    files = [
        {
            "file_name": "a.json",
            "dataset": "reviews",
            "content": "\n".join(sorted(mutated)),
        }
    ]
    data_dir = write_tables(tmp_path, source_files=files)
    assert_same_rows(
        jobs.load_review_json(spark, data_dir), by_hand.parse_review_rows(files)
    )
    assert_same_rows(jobs.infer_json_fields(spark, data_dir), count_fields(data_dir))


def infer_narrowest_type(values: list[str]) -> str:
    def is_integer(value: str, bits: int) -> bool:
        return (
            bool(re.fullmatch(r"[+-]?[0-9]+", value))
            and -(2**bits) <= int(value) < 2**bits
        )

    def is_date(value: str) -> bool:
        try:
            return date.fromisoformat(value).isoformat() == value
        except ValueError:
            return False

    type_checks = {
        "int": lambda value: is_integer(value, 31),
        "bigint": lambda value: is_integer(value, 63),
        "double": re.compile(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        ).fullmatch,
        "date": is_date,
        "boolean": lambda value: value.lower() in ("true", "false"),
    }
    matches = (
        name
        for name, check in type_checks.items()
        if values and all(map(check, values))
    )
    return next(matches, "string")


def test_inferred_csv_types_fit_all_values(spark, data_dir):
    column_values = defaultdict(list)
    for file in by_hand.filter_readable_files(
        read_table(data_dir, "source_files"), ".csv"
    ):
        header, records = by_hand.parse_csv_file(file)
        for name in header:
            column_values[file["dataset"], name] += [
                record[name] for record in records if name in record
            ]
    expected = [
        (*key, len(values), infer_narrowest_type(values))
        for key, values in column_values.items()
    ]
    assert_same_rows(jobs.infer_csv_types(spark, data_dir), expected)


def test_inferred_types_are_applied(spark, awkward_dir):
    typed_df = jobs.load_inferred_csv(spark, awkward_dir).select(
        "asin", "rank", "lot", "ratio", "flag"
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "string",
        "int",
        "bigint",
        "double",
        "boolean",
    ]
    expected = [("HOT", 7, 1, 1.0, True), ("HOT", -(2**31), 2**31, 500.0, False)]
    assert_same_rows(typed_df.dropna(), expected)

    recommendations_df = jobs.load_inferred_csv(
        spark, awkward_dir, dataset="recommendations"
    )
    assert recommendations_df.columns == [
        "file_name",
        "asins",
        "reviews.doRecommend",
        "x",
    ]
    assert recommendations_df.count() == 6


def test_loaded_rows_are_stored(spark, awkward_dir, tmp_path):
    loaded_df = jobs.load_review_json(spark, awkward_dir, str(tmp_path))
    assert_same_rows(TableStore(spark, str(tmp_path)).read("reviews"), loaded_df)


def generate_random_texts(count: int, longest: int = 8) -> list[str]:
    fragments = [*'aé😀 ,"\n\r\t\\#', '""', "\r\n", "null", "\\N"]
    rng = random.Random(3)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    ]


def test_large_csv_file_is_split_across_partitions(spark, tmp_path):
    descriptions = [
        *generate_random_texts(400, longest=30),
        "spans\nseveral blocks\n" * 300,
        "last",
    ]
    quoted = ['"' + text.replace('"', '""') + '"' for text in descriptions]
    content = "asin,description\r\n" + "".join(
        f"{n},{text}\r\n" for n, text in enumerate(quoted)
    )
    files = [{"file_name": "large.csv", "dataset": "products", "content": content}]
    folder = write_files(tmp_path / "landing", files)
    expected = [(str(n), text or None) for n, text in enumerate(descriptions)]

    large_file_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_file_conf):
        split_df = load_products(LandingFolder(spark, f"{folder}/large.csv"))
        rows_per_partition = Counter(to_tuples(split_df.select(F.spark_partition_id())))
        assert max(rows_per_partition.values()) < len(expected) / 2
        assert_same_rows(split_df.select("asin", "description"), expected)
    unsplit_df = load_products(LandingTable(source(spark, "source_files", files)))
    assert_same_rows(unsplit_df.select("asin", "description"), expected)


@pytest.mark.parametrize("pattern", ["", "/", "/*", "/*/part.csv"])
def test_duplicate_file_names_in_subfolders_do_not_collide(spark, tmp_path, pattern):
    files = [
        {
            "file_name": "day=1/part.csv",
            "dataset": "products",
            "content": "asin,brand\nA,Acme\n",
        },
        {
            "file_name": "late/part.csv",
            "dataset": "products",
            "content": "brand,asin\nZed,B\n",
        },
    ]
    folder = write_files(tmp_path / "landing", files)
    expected = by_hand.parse_csv_rows(files, "products", by_hand.PRODUCT_COLUMNS)
    assert_same_rows(load_products(LandingFolder(spark, folder + pattern)), expected)


def test_unclosed_quote_does_not_affect_other_files(spark, tmp_path):
    files = [
        {"file_name": "broken.csv", "dataset": "products", "content": 'asin\n"A\nB\n'},
        {"file_name": "sound.csv", "dataset": "products", "content": 'asin\n"C\nD"\n'},
    ]
    landing_folder = LandingFolder(spark, write_files(tmp_path / "landing", files))
    for landing_source in (
        landing_folder,
        LandingTable(source(spark, "source_files", files)),
    ):
        valid_df = load_products(landing_source).where("file_name = 'sound.csv'")
        assert to_tuples(valid_df.select("asin")) == [("C\nD",)]


def test_csv_export_round_trips_arbitrary_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "007",
        "\ufeffmark",
        "a\0b",
        "\0",
        *generate_random_texts(3000),
    ]
    rows = [
        (first, index, last)
        for index, (first, last) in enumerate(zip(texts, texts[::-1]))
    ]
    export_csv(
        create_dataframe(spark, "first string, `a.b` int, last string", rows),
        str(tmp_path),
    )
    assert_same_rows(read_csv_export(spark, str(tmp_path)), rows)


def test_csv_export_reads_invalid_numbers_as_null(spark, tmp_path):
    export_csv(
        create_dataframe(spark, "name string, votes int", [("a", 1)]), str(tmp_path)
    )
    (tmp_path / "export-edited.csv").write_text("name,votes\nb,many\n")
    assert_same_rows(read_csv_export(spark, str(tmp_path)), [("a", 1), ("b", None)])


def test_external_readers_see_only_latest_successful_export(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("mine")
    export_csv(spark.range(100, numPartitions=5).toDF("old"), str(tmp_path))
    export_csv(spark.range(4, numPartitions=2), str(tmp_path))
    with pytest.raises(Exception, match="is not true"):
        export_csv(
            spark.range(9).where(F.assert_true(F.col("id") < 5).isNull()), str(tmp_path)
        )
    expected = [(text,) for text in "0123"]
    assert_same_rows(spark.read.csv(str(tmp_path), header=True), expected)
    assert_same_rows(
        duckdb.sql(f"SELECT id::TEXT FROM '{tmp_path}/*.csv'").fetchall(), expected
    )
    assert (tmp_path / "_notes.txt").read_text() == "mine"


def test_plain_and_gzipped_exports_overwrite_each_other(spark, tmp_path):
    for compress, num_rows, num_partitions in [
        (False, 9, 3),
        (True, 7, 2),
        (True, 2, 1),
        (False, 4, 2),
    ]:
        df = spark.range(num_rows, numPartitions=num_partitions)
        export_csv(df, str(tmp_path), compress=compress)
        file_glob = f"{tmp_path}/*.csv.gz" if compress else f"{tmp_path}/*.csv"
        assert_same_rows(read_csv_export(spark, str(tmp_path)), df)
        assert_same_rows(spark.read.csv(str(tmp_path), "id long", header=True), df)
        assert_same_rows(
            duckdb.sql(f"SELECT id::BIGINT FROM '{file_glob}'").fetchall(), df
        )


def test_csv_export_raises_if_rows_would_be_lost(spark, tmp_path):
    with pytest.raises(ValueError, match="empty line"):
        export_csv(create_dataframe(spark, "votes int", [(1,), (None,)]), str(tmp_path))


def test_review_export_is_idempotent(spark, data_dir, tmp_path):
    expected = [
        (r["review_id"], r["asin"], text, by_hand.votes(r), length, r["overall"])
        for r in read_table(data_dir, "reviews")
        for text in [r["review_text"]]
        for length in [None if text is None else len(text)]
    ]
    jobs.review_csv_round_trip(spark, data_dir, str(tmp_path))
    assert_same_rows(
        jobs.review_csv_round_trip(spark, data_dir, str(tmp_path)), expected, 0
    )


def test_star_analysis_reads_json_files(spark, sample_dir, tmp_path):
    files = read_table(sample_dir, "source_files")
    report_df = star_rating_analysis_of_files(
        spark, write_files(tmp_path / "in", files, "reviews")
    )
    class_counts = Counter(
        by_hand.star_class({"overall": row[5]})
        for row in by_hand.parse_review_rows(files)
    )
    assert_same_rows(
        report_df.select("sentiment", "review_count"), class_counts.items()
    )
