"""Tests for the main job on table and file inputs, and for browsing its results from the CLI."""

import math
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from starsift.cli import build_parser, main
from starsift.jobs import discover_jobs
from starsift.operators.comparison import diff_tables
from starsift.operators.results import RESULT_TABLES
from starsift.operators.training import fit_weights
from starsift.plans import browsing, results, sentiment
from starsift.plans.files import tables_from_folders
from starsift.plans.results_sql import PUBLISH_ALL_RESULTS, RESULT_TABLE_QUERIES
from starsift.sources.csv_export import read_csv_export
from starsift.sources.store import TableStore
from starsift.sources.tables import SourceTables
from tests import by_hand
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    failing_writes,
    create_dataframe,
    read_table,
    run_sql,
    to_tuples,
    write_files,
    write_tables,
)

# The input folders intentionally include unsupported file types.
pytestmark = pytest.mark.filterwarnings("ignore:.* skipped, such as")

DATASETS = ["reviews", "products", "recommendations"]


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("published"))
    results.publish_all_results(spark, awkward_dir, output_dir)
    return output_dir


def assert_all_tables_match(store: TableStore, data_dir: str) -> None:
    assert store.tables() == sorted(RESULT_TABLE_QUERIES)
    for name, (query, _) in RESULT_TABLE_QUERIES.items():
        assert_matches_sql(store.read(name), data_dir, query)
    exported_df = read_csv_export(store.spark, store.export_folder("review_sentiment"))
    assert_same_rows(exported_df, store.read("review_sentiment"))


def build_tables_from_files(data_dir: str, output_dir) -> str:
    """Build tables with the reference parsers, giving the preferred duplicate the lowest ID."""

    def nulls_last(*values) -> list:
        return [(value is None, value) for value in values]

    files = read_table(data_dir, "source_files")
    review_columns = [
        "asin",
        "reviewer_id",
        "review_text",
        "summary",
        "overall",
        "helpful",
        "unix_review_time",
    ]
    reviews = [
        dict(zip(review_columns, row[1:])) for row in by_hand.parse_review_rows(files)
    ]
    listings = by_hand.parse_csv_rows(files, "products", by_hand.PRODUCT_COLUMNS)
    listings = [dict(zip(by_hand.PRODUCT_COLUMNS, row[1:])) for row in listings]
    answers = by_hand.parse_csv_rows(
        files, "recommendations", ["asins", "reviews.doRecommend"]
    )
    return write_tables(
        output_dir,
        reviews=sorted(
            reviews, key=lambda r: nulls_last(r["overall"], by_hand.votes(r))
        ),
        products=sorted(listings, key=lambda listing: nulls_last(listing["price"])),
        recommendations=[
            {"asins": asins, "do_recommend": answer} for _, asins, answer in answers
        ],
        sentiment_lexicon=read_table(data_dir, "sentiment_lexicon"),
    )


def test_results_from_landing_table(spark, data_dir, store, tmp_path):
    summary_df = results.results_from_files(spark, data_dir, store.root.path)
    parsed_dir = build_tables_from_files(data_dir, tmp_path / "parsed")
    assert_matches_sql(summary_df, parsed_dir, PUBLISH_ALL_RESULTS)
    assert_all_tables_match(store, parsed_dir)


def test_results_from_folders(spark, awkward_dir, store, tmp_path):
    files = read_table(awkward_dir, "source_files")
    folders = [write_files(tmp_path / dataset, files, dataset) for dataset in DATASETS]
    lexicon_df = SourceTables(spark, awkward_dir).lexicon
    results.results_from_folders(spark, *folders, store.root.path, lexicon_df)
    assert_all_tables_match(
        store, build_tables_from_files(awkward_dir, tmp_path / "parsed")
    )


def test_trains_model_from_files_when_none_is_provided(
    spark, sample_dir, store, tmp_path
):
    files = read_table(sample_dir, "source_files")
    options = [
        f"--{name}={write_files(tmp_path / name, files, name)}" for name in DATASETS
    ]
    main(["run", "results_from_folders", *options, "--output-dir", store.root.path])
    avg_ratings = dict(
        to_tuples(
            store.read("review_sentiment").groupBy("predicted_sentiment").avg("overall")
        )
    )
    assert avg_ratings["negative"] < 3 < 4 < avg_ratings["positive"]


def test_loads_raw_files_into_source_tables_for_downstream_jobs(
    spark, sample_dir, tmp_path
):
    files = read_table(sample_dir, "source_files")
    data_dir = str(tmp_path / "tables")
    folders = [write_files(tmp_path / dataset, files, dataset) for dataset in DATASETS]
    tables_from_folders(spark, *folders, data_dir)

    review_ids = {review["review_id"] for review in read_table(data_dir, "reviews")}
    assert len(review_ids) == len(by_hand.parse_review_rows(files))
    weights_df = fit_weights(SourceTables(spark, data_dir).reviews).select(
        "feature", "weight"
    )
    assert not weights_df.isEmpty()
    assert_same_rows(SourceTables(spark, data_dir).lexicon, weights_df)
    write_tables(tmp_path / "tables")
    assert_matches_sql(
        results.publish_all_results(spark, data_dir), data_dir, PUBLISH_ALL_RESULTS
    )
    with pytest.raises(AnalysisException, match="already exists"):
        tables_from_folders(spark, *folders, data_dir)


def test_rerun_completes_interrupted_run(spark, awkward_dir, store, tmp_path):
    review = {"asin": "A", "review_text": "old", "overall": 5}
    old_dir = write_tables(
        tmp_path / "older", reviews=[review], products=[{"asin": "A", "brand": "B"}]
    )
    results.publish_all_results(spark, old_dir, store.root.path)
    with failing_writes("brand_stats"), pytest.raises(InterruptedError):
        results.publish_all_results(spark, awkward_dir, store.root.path)
    assert to_tuples(store.read("brand_stats")) == [("B", 1, 5.0, None)]

    results.publish_all_results(spark, awkward_dir, store.root.path)
    assert_all_tables_match(store, awkward_dir)


def test_retried_model_swap_matches_full_run_with_new_model(
    spark, awkward_dir, store, tmp_path
):
    tables = {name: read_table(awkward_dir, name) for name in DATASETS}
    negated_lexicon = [
        row | {"weight": -row["weight"]}
        for row in read_table(awkward_dir, "sentiment_lexicon")
    ]
    new_model_dir = write_tables(
        tmp_path / "new", **tables, sentiment_lexicon=negated_lexicon
    )
    new = SourceTables(spark, new_model_dir)
    results.publish_all_results(spark, awkward_dir, store.root.path)
    initial_states = {name: store.state(name) for name in store.tables()}

    with failing_writes("review_sentiment"), pytest.raises(InterruptedError):
        results.relabel_stored_results(
            spark, store.root.path, new.recommendations, new.lexicon
        )
    transitions_df = results.relabel_stored_results(
        spark, store.root.path, new.recommendations, new.lexicon
    )
    assert ("negative", "positive") in to_tuples(
        transitions_df.select("old_label", "new_label")
    )
    assert_all_tables_match(store, new_model_dir)
    replaced_tables = {
        name for name, state in initial_states.items() if store.state(name) != state
    }
    assert replaced_tables == {"review_sentiment", "df_recommend_sentiment"}


def test_model_swap_writes_review_text_once_per_model(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    wrote_review_text = []

    def record_write(writer: DataFrameWriter, path: str, **options) -> None:
        original_write(writer, path, **options)
        wrote_review_text.append("review_text" in spark.read.parquet(path).columns)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    results.swap_sentiment_model(spark, awkward_dir, str(tmp_path))
    assert sum(wrote_review_text) == 2

    store = TableStore(spark, str(tmp_path))
    exported_df = read_csv_export(spark, store.export_folder("review_sentiment"))
    assert_same_rows(exported_df, store.read("review_sentiment"))
    assert {file.suffix for file in tmp_path.rglob("export-*")} == {".gz"}


def test_compares_two_runs_row_by_row(spark, awkward_dir, tmp_path):
    def read_rows_before_cutoff(name: str) -> list[dict]:
        return [
            row
            for row in read_table(awkward_dir, name)
            if (row["loaded_at"] or datetime.max).year < 2023
        ]

    old_dir = write_tables(
        tmp_path / "old",
        **{name: read_rows_before_cutoff(name) for name in DATASETS},
        sentiment_lexicon=read_table(awkward_dir, "sentiment_lexicon"),
    )

    def compute_expected_diff(name: str) -> tuple:
        runs = [
            run_sql(folder, RESULT_TABLE_QUERIES[name][0]).to_pylist()
            for folder in (old_dir, awkward_dir)
        ]
        old, new = (
            {(*map(row.get, RESULT_TABLES[name].key),): row for row in run}
            for run in runs
        )
        changed_columns = [
            [
                column
                for column, value in new[key].items()
                if value != pytest.approx(old[key][column], abs=1e-9)
            ]
            for key in old.keys() & new.keys()
        ]
        unchanged = changed_columns.count([])
        added = len(new.keys() - old.keys())
        removed = len(old.keys() - new.keys())
        counts = added, removed, len(changed_columns) - unchanged, unchanged
        return name, *counts, sorted(set().union(*changed_columns))

    expected = [*map(compute_expected_diff, RESULT_TABLES)]
    assert_same_rows(
        results.compare_result_runs(spark, awkward_dir, str(tmp_path / "runs")),
        expected,
    )
    changes_store = TableStore(spark, str(tmp_path / "runs" / "changes"))
    assert all(
        changes_store.read(f"{row[0]}_changes").count() == sum(row[1:4])
        for row in expected
    )


def test_diff_handles_null_keys_special_doubles_and_tolerance(spark):
    pairs = {
        None: (1.0, 1 + 1e-10),
        "nan": (math.nan,) * 2,
        "inf": (math.inf,) * 2,
        "null": (None,) * 2,
    }
    pairs |= {"to nan": (None, math.nan), "moved": (1.0, 1 + 1e-8)}
    old_df, new_df = (
        create_dataframe(
            spark,
            "name string, value double",
            [
                (unmatched_key, None),
                *[(key, pair[side]) for key, pair in pairs.items()],
            ],
        )
        for side, unmatched_key in enumerate(["gone", "come"])
    )
    expected = [("gone", "removed", []), ("come", "added", [])]
    expected += [(name, "changed", ["value"]) for name in ("to nan", "moved")]
    assert_same_rows(diff_tables(old_df, new_df, ["name"]).drop("old", "new"), expected)


def test_browsing_and_exporting_do_not_modify_stored_table(
    spark, sample_dir, published, tmp_path
):
    store = TableStore(spark, published)
    initial_state = store.state("review_sentiment")
    for job in (
        browsing.faceted_filter,
        browsing.column_facets,
        browsing.export_result_view,
    ):
        job(spark, sample_dir, published)
    assert store.state("review_sentiment") == initial_state

    export_args = [
        "--contains",
        "brand=^acme$",
        "--columns",
        "review_count",
        "--to",
        str(tmp_path),
    ]
    main(["export", published, "brand_stats", *export_args])
    acme_df = store.read("brand_stats").where("lower(brand) = 'acme'")
    expected_df = acme_df.selectExpr("string(review_count)")
    assert_same_rows(spark.read.csv(str(tmp_path), header=True), expected_df)


def test_standalone_sentiment_job_exports_scored_table(spark, awkward_dir, store):
    scored_df = sentiment.review_sentiment(spark, awkward_dir, store.root.path)
    assert store.tables() == ["review_sentiment"]
    assert_same_rows(
        read_csv_export(spark, store.export_folder("review_sentiment")), scored_df
    )


def test_describe_results_reports_schemas_and_row_counts(spark, awkward_dir, store):
    metadata_df = results.describe_results(spark, awkward_dir, store.root.path)
    row_counts = {
        name: len(run_sql(awkward_dir, query))
        for name, (query, _) in RESULT_TABLE_QUERIES.items()
    }
    expected = [
        (name, position, *column, row_count)
        for name, row_count in row_counts.items()
        for position, column in enumerate(store.read(name).dtypes, 1)
    ]
    assert_same_rows(metadata_df.drop("description"), expected)
    assert metadata_df.select("description").dropna().distinct().count() == 8


@pytest.mark.parametrize(
    ("command", "arguments", "printed"),
    [
        ("tables", ["--rows", "40"], "df_recommend_sentiment"),
        ("sql", ["SELECT max(brand) FROM brand_stats"], "Éclair"),
        ("preview", ["brand_stats", "--columns", "brand", "--limit", "2"], " Acme"),
        ("facets", ["review_sentiment", "--choose", "sentiment_index=0"], "[negative]"),
        ("chart", ["review_length_summary"], "percent_of_total"),
        ("superseded", [], "folder"),
    ],
)
def test_browsing_commands(published, capsys, command, arguments, printed):
    main([command, published, *arguments])
    assert printed in capsys.readouterr().out


def test_filter_command_saves_matching_rows(spark, published, tmp_path):
    filters = [
        "--contains",
        "review_text=refund",
        "--choose",
        "overall=1.0",
        "--choose",
        "overall=2",
        "--columns",
        "brand",
        "asin",
    ]
    main(
        [
            "filter",
            published,
            "review_sentiment",
            *filters,
            "--save",
            str(tmp_path / "found"),
        ]
    )
    scored_df = TableStore(spark, published).read("review_sentiment")
    filtered_df = scored_df.where("review_text LIKE '%refund%' AND overall IN (1, 2)")
    expected = to_tuples(filtered_df.select("brand", "asin"))
    assert expected
    assert_same_rows(spark.read.parquet(str(tmp_path / "found")), expected)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())
