"""Command-line interface for running jobs and browsing their output tables."""

from __future__ import annotations

import argparse
import inspect
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import Job, discover_jobs
from starsift.operators import browsing
from starsift.operators.charts import CHARTS, chart_points
from starsift.operators.results import RESULT_TABLES, describe_tables
from starsift.plans.browsing import export_result_view
from starsift.session import build_session
from starsift.sources.store import TableStore

Action = Callable[[SparkSession, argparse.Namespace], DataFrame]

# argparse settings by job parameter annotation. DataFrame parameters are passed as Parquet paths.
OPTION_TYPES = {
    "str": {"type": str},
    "int": {"type": int},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence[str]": {"nargs": "+"},
    "DataFrame": {"metavar": "PARQUET"},
}


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run a command, then show the first rows of its result or save the full result as Parquet."""
    options = (parser or build_parser()).parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    result_df = options.action(spark, options)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=options.width)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    _add_jobs(
        subparsers.add_parser("run", help="run a job; 'run --help' lists them"),
        discover_jobs(),
    )

    def add_store_command(
        name: str, action: Action, *positional_args: str
    ) -> argparse.ArgumentParser:
        command = _add_command(subparsers, name, action, action.__doc__)
        command.add_argument("store", help="the output folder of earlier jobs")
        for argument in positional_args:
            command.add_argument(argument)
        return command

    add_store_command("tables", _tables)
    add_store_command("sql", _run_sql, "query")
    add_store_command("chart", _get_chart_points).add_argument("table", choices=CHARTS)
    preview = add_store_command("preview", _preview_table, "table")
    preview.add_argument("--columns", nargs="+")
    preview.add_argument("--limit", type=int, default=browsing.PREVIEW_ROWS)
    export = add_store_command("export", _export_csv, "table")
    export.add_argument("--to", metavar="FOLDER", help="by default inside the store")
    for command in (
        add_store_command("filter", _filter_table, "table"),
        add_store_command("facets", _get_facets, "table"),
        export,
    ):
        command.add_argument(
            "--columns", nargs="+", help="filters may be on other columns too"
        )
        for flag, value in (("--contains", "PATTERN"), ("--choose", "VALUE")):
            command.add_argument(
                flag,
                type=_parse_assignment,
                action="append",
                default=[],
                metavar=f"COLUMN={value}",
            )
    add_store_command("superseded", _list_superseded_versions).set_defaults(width=0)
    return parser


def build_job_parser(
    program: str, description: str, jobs: Mapping[str, Job]
) -> argparse.ArgumentParser:
    """Build an argument parser that exposes only the given jobs."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    _add_jobs(parser, jobs)
    return parser


def _add_jobs(parser: argparse.ArgumentParser, jobs: Mapping[str, Job]) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_job(subparsers, name, job)


def _add_command(
    subparsers, name: str, action: Action, description: str
) -> argparse.ArgumentParser:
    command = subparsers.add_parser(
        name, help=description.partition("\n")[0], description=description
    )
    command.set_defaults(action=action)
    output_group = command.add_argument_group("output")
    output_group.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    output_group.add_argument(
        "--width", type=int, default=60, help="characters per cell; 0 for all"
    )
    output_group.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    return command


def _add_job(subparsers, name: str, job: Job) -> None:
    """Register a job as a subcommand, with an option for each parameter of a supported type."""
    parameters = inspect.signature(job).parameters
    param_types = {
        key: param.annotation.removesuffix(" | None")
        for key, param in parameters.items()
    }
    param_types = {
        key: type_name
        for key, type_name in param_types.items()
        if type_name in OPTION_TYPES
    }

    def run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
        kwargs = {
            key: getattr(options, key)
            for key in param_types
            if getattr(options, key) is not None
        }
        input_dfs = {
            key: spark.read.parquet(kwargs[key])
            for key in kwargs
            if param_types[key] == "DataFrame"
        }
        return job(spark, **{**kwargs, **input_dfs})

    command = _add_command(subparsers, name, run_job, inspect.getdoc(job))
    for key, type_name in param_types.items():
        required = parameters[key].default is inspect.Parameter.empty
        command.add_argument(
            f"--{key.replace('_', '-')}", required=required, **OPTION_TYPES[type_name]
        )


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} lacks an '=' after the column name")
    return name, value


def _tables(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the stored tables with their columns and sizes."""
    return describe_tables(TableStore(spark, options.store))


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a SQL query over the stored tables."""
    return TableStore(spark, options.store).sql(options.query)


def _get_chart_points(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Return the chart data points for a result table."""
    return chart_points(TableStore(spark, options.store), options.table).orderBy(
        "position"
    )


def _preview_table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the first rows of a table in deterministic order."""
    df = TableStore(spark, options.store).read(options.table)
    key = RESULT_TABLES[options.table].key if options.table in RESULT_TABLES else None
    return browsing.preview(df, options.columns, options.limit, key)


def _filter_table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Filter a table by pattern for columns with over 50 distinct values, otherwise by value."""
    patterns = dict(options.contains)
    choices = _parse_choices(options)
    filters = {
        name: browsing.ColumnFilter(patterns.get(name, ""), choices.get(name, ()))
        for name in {*patterns, *choices}
    }
    df = TableStore(spark, options.store).read(options.table)
    return browsing.view(browsing.faceted_filter(df, filters), columns=options.columns)


def _export_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export the rows that match all filters to a plain CSV directory."""
    view = {
        "choices": _parse_choices(options),
        "patterns": dict(options.contains),
        "columns": options.columns,
    }
    return export_result_view(
        spark, None, options.store, options.table, view, options.to
    )


def _parse_choices(options: argparse.Namespace) -> dict[str, list[str]]:
    choices = defaultdict(list)
    for name, value in options.choose:
        choices[name].append(value)
    return choices


def _get_facets(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the filter options for each column after applying the given filters."""
    return browsing.column_facets(_filter_table(spark, options))


def _list_superseded_versions(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """List superseded version directories, which are safe to delete once they have no readers."""
    paths = pa.array(TableStore(spark, options.store).superseded(), pa.string())
    return spark.createDataFrame(pa.table({"folder": paths}))
