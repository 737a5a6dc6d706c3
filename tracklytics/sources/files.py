"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``. Paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, relative_path: str):
        return self._path_class(f"{self.root}/{relative_path}")

    def exists(self, relative_path: str = "") -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(relative_path))

    def is_file(self, relative_path: str = "") -> bool:
        """Return whether the path is an existing file rather than a directory."""
        return self._system.isFile(self._path(relative_path))

    def uris(self) -> Iterator[str]:
        """Yield the URI of every file under ``root``, including hidden files that Spark skips."""
        directories = [self._path("")]
        while directories:
            for status in self._system.listStatus(directories.pop()):
                if status.isDirectory():
                    directories.append(status.getPath())
                else:
                    yield status.getPath().toUri().toString()

    def remove(self, relative_path: str) -> None:
        """Recursively delete a file or directory. Use only on paths created by the current run."""
        self._system.delete(self._path(relative_path), True)

    def names(self, pattern: str) -> list[str]:
        """Return the names of the entries that match a glob pattern, in ascending order."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, if any."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def _matches(self, pattern: str):
        return self._system.globStatus(self._path(pattern)) or []

    def read_text(self, relative_path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small file. Raises ``FileExistsError`` if it already exists."""
        target_path = self._path(relative_path)
        temp_path = self._path(f"{relative_path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.root}/{relative_path}")
