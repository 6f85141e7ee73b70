"""Jobs that load, inspect and export raw files.

Jobs with a ``folder`` parameter read from that folder, or from the ``source_files`` table if unset.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.cleaning import with_review_metrics
from starsift.operators.training import fit_weights
from starsift.plans.preparation import profile_source_tables
from starsift.sources import accounting, loaders, profiling
from starsift.sources.csv_export import export_csv, read_csv_export
from starsift.sources.deliveries import FileSource, LandingFolder, LandingTable
from starsift.sources.store import TableStore
from starsift.sources.tables import SourceTables
from starsift.workspace import run_concurrently


def tables_from_folders(
    spark: SparkSession,
    reviews: str,
    products: str,
    recommendations: str,
    tables_dir: str,
) -> DataFrame:
    """Create the source tables used by all other jobs from three raw files or folders.

    The sentiment lexicon is trained on the review star ratings. Existing tables are not modified.
    """
    tables = SourceTables(spark, tables_dir)
    paths = {
        "reviews": reviews,
        "products": products,
        "recommendations": recommendations,
    }
    load_recommendations = partial(
        loaders.load_csv, fields=loaders.RECOMMENDATION_FIELDS
    )
    parsed = {}
    for name, load in (
        accounting.LOADERS | {"recommendations": load_recommendations}
    ).items():
        source = LandingFolder(spark, paths[name], name)
        parsed[name] = load(source)
        accounting.validate_source(paths[name], source, parsed[name])
    for name, df in parsed.items():
        tables.create(name, df)
    tables.create("sentiment_lexicon", fit_weights(tables.reviews))
    return profile_source_tables(spark, tables_dir)


def load_source_delivery(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    reviews: str | None = None,
    products: str | None = None,
    recommendations: str | None = None,
) -> DataFrame:
    """Load arbitrarily named files into the three source tables and report on each file.

    Each source is read from its given path, falling back to the landing table. A source with no
    valid rows leaves its stored table unchanged. The report is also saved as ``delivery_report``.
    """
    store = TableStore(spark, output_dir)
    paths = {
        "reviews": reviews,
        "products": products,
        "recommendations": recommendations,
    }
    sources, reports = {}, []
    if data_dir is not None:
        landing_df = SourceTables(spark, data_dir).source_files
        sources = {
            name: LandingTable(landing_df, name, any_name=True) for name in paths
        }
        reports = [accounting.report_unknown_files(landing_df)]
    for name in filter(paths.get, paths):
        sources[name] = LandingFolder(spark, paths[name], name, any_name=True)
    if not sources:
        raise ValueError(
            "Give either the folder of the source tables or the files of a source"
        )
    load_tasks = [
        partial(accounting.load_source, store, *item) for item in sources.items()
    ]
    reports += run_concurrently(spark, *load_tasks)
    return store.publish("delivery_report", reduce(DataFrame.unionByName, reports))


def load_review_json(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load JSON Lines into the typed ``reviews`` table, keeping malformed lines for inspection."""
    reviews = loaders.load_reviews(
        _resolve_file_source(spark, data_dir, folder, "reviews")
    )
    return TableStore(spark, output_dir).publish("reviews", reviews)


def load_product_csv(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load catalogue CSV files into the ``products`` table, regardless of column order."""
    products = loaders.load_products(
        _resolve_file_source(spark, data_dir, folder, "products")
    )
    return TableStore(spark, output_dir).publish("products", products)


def load_recommendation_csv(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load recommendation CSV files into the ``answers`` table, one row per listed product."""
    answers = loaders.load_answers(
        _resolve_file_source(spark, data_dir, folder, "recommendations")
    )
    return TableStore(spark, output_dir).publish("answers", answers)


def load_inferred_csv(
    spark: SparkSession,
    data_dir: str | None = None,
    folder: str | None = None,
    dataset: str = "products",
) -> DataFrame:
    """Read every column of a CSV source using schema inference instead of a declared schema."""
    return profiling.load_inferred_csv(
        _resolve_file_source(spark, data_dir, folder, dataset)
    )


def profile_source_files(
    spark: SparkSession, data_dir: str | None = None, folder: str | None = None
) -> DataFrame:
    """Profile each file's rows and columns, reporting unreadable files instead of failing."""
    return profiling.profile_files(_resolve_file_source(spark, data_dir, folder))


def infer_csv_types(
    spark: SparkSession, data_dir: str | None = None, folder: str | None = None
) -> DataFrame:
    """Infer the narrowest type that fits all values for every column of each CSV source."""
    return profiling.infer_csv_types(_resolve_file_source(spark, data_dir, folder))


def infer_json_fields(
    spark: SparkSession, data_dir: str | None = None, folder: str | None = None
) -> DataFrame:
    """Report field names, types and frequencies in the review files to detect schema drift."""
    return profiling.infer_json_fields(
        _resolve_file_source(spark, data_dir, folder, "reviews")
    )


def review_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export reviews with their vote count and length to CSV, then read the export back."""
    reviews = with_review_metrics(SourceTables(spark, data_dir).reviews).select(
        "review_id", "asin", "review_text", "vote_count", "review_length", "overall"
    )
    folder = TableStore(spark, output_dir).export_folder("reviews")
    export_csv(reviews, folder)
    return read_csv_export(spark, folder)


def _resolve_file_source(
    spark: SparkSession,
    data_dir: str | None,
    folder: str | None,
    dataset: str | None = None,
) -> FileSource:
    if folder is not None:
        return LandingFolder(spark, folder, dataset)
    if data_dir is None:
        raise ValueError(
            "Give either the folder of the source tables or a folder of files"
        )
    return LandingTable(
        SourceTables(spark, data_dir).source_files, dataset, spread=True
    )
