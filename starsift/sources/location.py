"""Path operations for any Hadoop-compatible filesystem."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, used for listings and small metadata files, not table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def uri(self) -> str:
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._files.makeQualified(self._path).depth()

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def hidden_files(self) -> list[str]:
        """Return the URIs of files at or below this path or glob that Spark's readers ignore.

        A file is hidden if its name, or an intermediate directory's, starts with ``_`` or ``.``.
        """
        hidden_entries = [
            e
            for e in self._matches("")
            if e.isFile() and e.getPath().getName()[0] in "_."
        ]
        subdir_glob = ""
        while len(self._matches(f"{subdir_glob}/*")):
            hidden_entries += self._matches(f"{subdir_glob}/[_.]*")
            subdir_glob += "/*"
        for entry in hidden_entries:
            hidden_entries += (
                self._files.listStatus(entry.getPath()) if entry.isDirectory() else []
            )
        return [
            entry.getPath().toUri().toString()
            for entry in hidden_entries
            if entry.isFile()
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_with_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.pending")
        temp_file.write_text(text)
        if not self._files.rename(temp_file._path, self._path):
            raise OSError(f"Could not create {self.path}")

    def make_temporary_folder(self) -> Callable[[], object]:
        """Create this directory, which must not exist, and delete it on application exit.

        Returns a cleanup callback that deletes it immediately.
        """
        if self._files.exists(self._path):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        return lambda: self._files.delete(self._path, True)

    def _matches(self, pattern: str) -> Sequence:
        glob_location = Location(self.spark, self.path.rstrip("/") + pattern)
        return self._files.globStatus(glob_location._path) or []
