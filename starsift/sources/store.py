"""Named Parquet tables stored under a common root folder."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.operators.joins import join_null_safe
from starsift.operators.ordering import keep_first
from starsift.sources.location import Location
from starsift.sources.versions import Commit, VersionedFolder
from starsift.workspace import run_concurrently, create_scratch_folder

TABLE_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")

# Tiered compaction merges this many append or change folders of one tier into a single folder of
# the next. This keeps read and write amplification logarithmic in the number of writes.
FOLDERS_PER_MERGE = 16

PARTITION_COLUMN = "partition"


class TableStore:
    """Reads and writes tables by name. Every write is atomic.

    A later run only needs ``root`` to reopen the tables. If it is omitted, tables are written to a
    scratch folder that is deleted when the application exits. Writes with an already committed
    ``batch_id`` are skipped, so a restarted stream can safely replay its last batch.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, root or create_scratch_folder(spark))

    def __contains__(self, name: str) -> bool:
        return self._folder(name).current() is not None

    def tables(self) -> list[str]:
        return [
            n
            for n in self.root.children()
            if TABLE_NAME_PATTERN.fullmatch(n) and n in self
        ]

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given ``partitions``, unaffected by later writes."""
        commit = self.state(name)
        if partitions is not None:
            paths = [
                path for path in commit.rows if _parse_partition_id(path) in partitions
            ]
            commit = replace(commit, rows=paths)
        return self._open(self._folder(name), commit)

    def state(self, name: str) -> Commit:
        commit = self._folder(name).current()
        if commit is None:
            raise LookupError(f"There is no table {name!r} in {self.root.path}")
        return commit

    def sql(self, query: str) -> DataFrame:
        """Register every stored table as a temporary view of the same name and run ``query``."""
        for name in self.tables():
            self.read(name).createOrReplaceTempView(name)
        return self.spark.sql(query)

    def create(self, name: str, schema: StructType | str) -> None:
        """Create an empty table if it does not already exist."""
        if name not in self:
            table_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            folder = self._folder(name)
            folder.commit(folder.next_version(), Commit(table_schema.jsonValue()))

    def publish(
        self, name: str, df: DataFrame, *, if_any: Column | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame backed by the written files.

        If ``if_any`` is given, the write is only committed when at least one row matches it.
        """
        folder = self._folder(name)
        commit = Commit(df.schema.jsonValue(), [_write_uncommitted_version(folder, df)])
        written_df = self._open(folder, commit)
        if if_any is None or not written_df.where(if_any).isEmpty():
            folder.commit(commit.rows[0], commit)
        return written_df

    @contextmanager
    def publishing(
        self, name: str, df: DataFrame, *temp_cols: str
    ) -> Iterator[DataFrame]:
        """Stage ``df``, yield the staged data, and overwrite the table if the block succeeds.

        ``temp_cols`` are written for the block to read, but are excluded from the table schema.
        """
        folder = self._folder(name)
        version = _write_uncommitted_version(folder, df)
        yield self._open(folder, Commit(df.schema.jsonValue(), [version]))
        folder.commit(
            version, Commit(df.drop(*temp_cols).schema.jsonValue(), [version])
        )

    def replace_partitions(
        self, name: str, df: DataFrame, partition: Column, *, load: str | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``. ``partition`` must be a non-null integer.

        An unpartitioned table is fully overwritten. ``load`` is recorded in the same commit.
        """
        folder = self._folder(name)
        commit = folder.current()
        if commit is None or not commit.partitioned:
            commit = Commit(df.schema.jsonValue(), partitioned=True)
        df = _enforce_schema(df, commit).withColumn(PARTITION_COLUMN, partition)
        version = _write_uncommitted_version(
            folder, df.hint("rebalance", PARTITION_COLUMN), PARTITION_COLUMN
        )
        entries = Location(self.spark, folder.path(version)).children()
        paths = [
            *commit.rows,
            *[f"{version}/{entry}" for entry in entries if "=" in entry],
        ]
        latest_paths = {_parse_partition_id(path): path for path in paths}
        loads = commit.loads if load is None else [*commit.loads, load]
        folder.commit(
            version, replace(commit, rows=[*latest_paths.values()], loads=loads)
        )

    def publish_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Publish multiple tables concurrently."""
        run_concurrently(
            self.spark, *[partial(self.publish, *table) for table in tables.items()]
        )

    def append(self, name: str, df: DataFrame, *, batch_id: int | None = None) -> None:
        """Append ``df`` to the table."""
        folder = self._folder(name)
        commit = folder.current() or Commit(df.schema.jsonValue())
        if commit.keys or commit.partitioned:
            raise ValueError(
                f"Table {name!r} has keys or partitions; upsert into it instead"
            )
        if not commit.includes(batch_id):
            commit = self._add(
                folder, _with_batch_id(commit, batch_id), _enforce_schema(df, commit)
            )
            self._merge_folders(folder, commit, "rows")

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        *,
        delete: Column | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``df``, which must be unique on ``keys``. Key matching is null-safe.

        Rows matching ``delete`` remove their key instead. Only the incoming rows are written, and
        the base data is not rewritten until the accumulated changes reach half its size, so the
        cost scales with the size of the changes rather than the size of the table.
        """
        folder = self._folder(name)
        commit = folder.current() or Commit(df.schema.jsonValue())
        if commit.partitioned or commit.keys not in ([], list(keys)):
            raise ValueError(
                f"Table {name!r} is kept by {commit.keys or 'partitions'}, not {keys}"
            )
        if commit.includes(batch_id):
            return
        commit = replace(_with_batch_id(commit, batch_id), keys=list(keys))
        df = _enforce_schema(df, commit)
        is_deleted = F.lit(False) if delete is None else delete.eqNullSafe(True)
        if not commit.rows:
            self._add(folder, commit, df.where(~is_deleted))
            return

        changes = df.withColumns(
            {"_version": F.lit(folder.next_version()), "_deleted": is_deleted}
        )
        commit = self._add(folder, commit, changes, "changes")
        if not _find_compaction_candidates(commit, "changes"):
            return
        if 2 * folder.size(commit.changes) >= folder.size(commit.rows):
            empty_commit = replace(commit, rows=[], changes=[], tiers={})
            self._add(folder, empty_commit, self._open(folder, commit))
        else:
            self._merge_folders(folder, commit, "changes")

    def export_folder(self, name: str) -> str:
        """Return the path of a table's CSV export."""
        return f"{self.root.path}/csv-exports/{name}"

    def stream_folder(self, name: str) -> str:
        """Return the checkpoint location of a stream that writes to this store."""
        return f"{self.root.path}/stream-progress/{name}"

    def superseded(self) -> list[str]:
        """List folders that no table references anymore. Cleanup is left to the store's owner."""
        return [
            path for name in self.tables() for path in self._folder(name).superseded()
        ]

    def _folder(self, name: str) -> VersionedFolder:
        if not TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is not a valid table name")
        return VersionedFolder(self.root / name)

    def _add(
        self,
        folder: VersionedFolder,
        commit: Commit,
        df: DataFrame,
        kind: str = "rows",
        tier: int = 0,
    ) -> Commit:
        """Write ``df`` and commit it as an additional ``rows`` or ``changes`` folder."""
        version = _write_uncommitted_version(folder, df)
        folders = [*getattr(commit, kind), version]
        tiers = {name: commit.tiers.get(name, 0) for name in folders} | {version: tier}
        commit = replace(commit, **{kind: folders}, tiers=tiers)
        folder.commit(version, commit)
        return commit

    def _merge_folders(
        self, folder: VersionedFolder, commit: Commit, kind: str
    ) -> None:
        read = self._open if kind == "rows" else self._latest_changes
        while candidates := _find_compaction_candidates(commit, kind):
            merged_df = read(folder, replace(commit, **{kind: candidates})).hint(
                "rebalance"
            )
            base_commit = replace(
                commit, **{kind: getattr(commit, kind)[: -len(candidates)]}
            )
            commit = self._add(
                folder, base_commit, merged_df, kind, commit.tiers[candidates[0]] + 1
            )

    def _open(self, folder: VersionedFolder, commit: Commit) -> DataFrame:
        base_df = self.spark.read.schema(commit.schema).parquet(
            *map(folder.path, commit.rows)
        )
        if not commit.changes:
            return base_df
        changed_keys = self._changes(folder, commit).select(*commit.keys)
        unchanged_df = join_null_safe(base_df, changed_keys, commit.keys, "left_anti")
        upserts = self._latest_changes(folder, commit).where("NOT _deleted")
        return unchanged_df.unionByName(upserts.drop("_version", "_deleted"))

    def _changes(self, folder: VersionedFolder, commit: Commit) -> DataFrame:
        schema = commit.schema.add("_version", "string").add("_deleted", "boolean")
        return self.spark.read.schema(schema).parquet(*map(folder.path, commit.changes))

    def _latest_changes(self, folder: VersionedFolder, commit: Commit) -> DataFrame:
        changes = self._changes(folder, commit)
        if len(commit.changes) == 1:
            return changes
        return keep_first(changes, commit.keys, [F.desc("_version")])


def _write_uncommitted_version(
    folder: VersionedFolder, df: DataFrame, partition_col: str | None = None
) -> str:
    """Write ``df`` as a new version, which readers will not see until it is committed."""
    version = folder.next_version()
    df.write.parquet(
        folder.path(version), partitionBy=partition_col, compression="zstd"
    )
    return version


def _find_compaction_candidates(commit: Commit, kind: str) -> list[str]:
    """Return the latest row or change folders if enough share a tier to be compacted."""
    candidates = getattr(commit, kind)[-FOLDERS_PER_MERGE:]
    is_same_tier = len({commit.tiers.get(name) for name in candidates}) == 1
    return candidates if len(candidates) == FOLDERS_PER_MERGE and is_same_tier else []


def _parse_partition_id(path: str) -> int:
    return int(path.rpartition("=")[2])


def _with_batch_id(commit: Commit, batch_id: int | None) -> Commit:
    return commit if batch_id is None else replace(commit, batch_id=batch_id)


def _enforce_schema(df: DataFrame, commit: Commit) -> DataFrame:
    """Raise on a schema mismatch, which could make the table unreadable or silently drop columns."""
    expected = {column.name: column.dataType.simpleString() for column in commit.schema}
    if dict(df.dtypes) != expected:
        raise ValueError(
            f"The table has the columns {expected}, but the rows {dict(df.dtypes)}"
        )
    return df
