"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from starsift.sources.tables import ROW_ID_COLUMNS, SCHEMAS
from starsift.sources.versions import Commit, VersionedFolder


def create_dataframe(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts; columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def source(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a source DataFrame from dicts, generating sequential row IDs where not provided."""
    return create_dataframe(spark, SCHEMAS[name], _add_row_ids(name, rows))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Append a Parquet file to each given source table and create other missing tables empty."""
    for name, schema in SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = _to_arrow_table(
                schema, _add_row_ids(name, tables.get(name, []))
            )
            pq.write_table(arrow_table, table_dir / "_landing")
            (table_dir / "_landing").rename(
                table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            )
    return str(folder)


def write_files(folder: Path, files: list[dict], dataset: str | None = None) -> str:
    """Write landing table rows to disk as files."""
    folder.mkdir(parents=True)
    for file in files:
        if dataset in (None, file["dataset"]):
            path = folder / file["file_name"]
            path.parent.mkdir(exist_ok=True)
            path.write_bytes((file["content"] or "").encode())
    return str(folder)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(path.stem)
        return connection.sql(query).to_arrow_table()


def to_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*[column.to_pylist() for column in rows.columns]))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _is_close(*pair, tolerance) for pair in zip(actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row!r:.400} instead of {expected_row!r:.400}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(data_dir, query)
    actual_schema, expected_schema = (
        from_arrow_schema(table.schema).simpleString() for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"got {actual_schema} instead of {expected_schema}"
    assert_same_rows(actual, expected)


def counted(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Pass rows through unchanged, adding their count to ``rows_read`` on every evaluation."""

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def failing_writes(table: str, after_commit: bool = False) -> Iterator[None]:
    """Fail each write to ``table`` once its files are written, just before or after the commit."""
    original_commit = VersionedFolder.commit

    def failing_commit(folder: VersionedFolder, version: str, record: Commit) -> None:
        has_files = any(
            path.startswith(version) for path in record.rows + record.changes
        )
        should_fail = has_files and f"/{table}/" in folder.path(version)
        if after_commit or not should_fail:
            original_commit(folder, version, record)
        if should_fail:
            raise InterruptedError(table)

    with patch.object(VersionedFolder, "commit", failing_commit):
        yield


def _add_row_ids(name: str, rows: Iterable[dict]) -> list[dict]:
    if name not in ROW_ID_COLUMNS:
        return list(rows)
    return [{ROW_ID_COLUMNS[name]: row_id, **row} for row_id, row in enumerate(rows, 1)]


def _to_arrow_table(schema: str, rows: Iterable) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
