"""Versioned folders with atomic commits."""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from dataclasses import asdict, dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from starsift.sources.location import Location

COMMIT_FILE = "_commit.json"
HINT_FILE = "_latest"
VERSION_NAME_PATTERN = re.compile(r"v\d{10}")


@dataclass(frozen=True)
class Commit:
    """Metadata for the table snapshot produced by a completed write.

    ``rows`` lists the base data folders, and ``changes`` lists the folders that override those rows
    by ``keys``. ``tiers`` records how many times each folder's rows have been compacted. In a
    ``partitioned`` table, each folder holds one partition. ``batch_id`` is the last committed
    streaming batch, and ``loads`` lists the committed batch loads.
    """

    columns: dict
    rows: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    tiers: dict[str, int] = field(default_factory=dict)
    partitioned: bool = False
    batch_id: int | None = None
    loads: list[str] = field(default_factory=list)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    def includes(self, batch_id: int | None) -> bool:
        return (
            batch_id is not None
            and self.batch_id is not None
            and batch_id <= self.batch_id
        )


class VersionedFolder:
    """Stores each write in a new numbered subfolder, visible once its commit file exists.

    Data is never overwritten, so readers keep a consistent snapshot during a write and never see a
    partial write. Only one writer at a time is supported. A hint file points to a recent version,
    so the current one can be found without a directory listing, however many versions exist.
    """

    def __init__(self, folder: Location):
        self._folder = folder

    def path(self, version: str) -> str:
        return f"{self._folder.path}/{version}"

    def next_version(self) -> str:
        return _format_version_name(self._last_number() + 1)

    def commit(self, version: str, commit: Commit) -> None:
        self._commit_file(version).create_with_text(json.dumps(asdict(commit)))
        (self._folder / HINT_FILE).write_text(version)

    def size(self, versions: list[str]) -> int:
        return sum((self._folder / version).size() for version in versions)

    def current(self) -> Commit | None:
        version = self._current_version()
        return None if version is None else self._read_commit(version)

    def superseded(self) -> list[str]:
        """Return the paths of older versions that the current commit does not reference."""
        current = self._current_version()
        if current is None:
            return []
        commit = self._read_commit(current)
        referenced = {
            folder.partition("/")[0] for folder in commit.rows + commit.changes
        }
        return [
            self.path(v)
            for v in self._versions()
            if v < current and v not in referenced
        ]

    def _versions(self) -> list[str]:
        return [
            name
            for name in self._folder.children()
            if VERSION_NAME_PATTERN.fullmatch(name)
        ]

    def _last_number(self) -> int:
        """Return the highest version number, committed or not.

        The hint file may be stale or partially written.
        """
        hint_file = self._folder / HINT_FILE
        try:
            hinted_version = hint_file.read_text() if hint_file.is_file() else ""
        except Py4JJavaError:
            hinted_version = ""
        if not VERSION_NAME_PATTERN.fullmatch(hinted_version):
            return max((int(version[1:]) for version in self._versions()), default=0)

        def is_unused(number: int) -> bool:
            return not (self._folder / _format_version_name(number)).exists()

        start, offset = int(hinted_version[1:]), 1
        while not is_unused(start + offset):
            offset *= 2
        return start + bisect_left(
            range(start + 1, start + offset), True, key=is_unused
        )

    def _current_version(self) -> str | None:
        versions_desc = map(_format_version_name, range(self._last_number(), 0, -1))
        return next(
            (name for name in versions_desc if self._commit_file(name).is_file()), None
        )

    def _commit_file(self, version: str) -> Location:
        return self._folder / f"{version}/{COMMIT_FILE}"

    def _read_commit(self, version: str) -> Commit:
        return Commit(**json.loads(self._commit_file(version).read_text()))


def _format_version_name(number: int) -> str:
    return f"v{number:010d}"
