"""File system helpers for any storage that Spark can access."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. The path does not have to exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the absolute path with its scheme, as Spark reports it for input files."""
        return self._fs.makeQualified(self._to_path(self.path)).toString()

    def numbered(self, prefix: str) -> list[int]:
        """Return the integer values of existing `<prefix>=<n>` subpaths in ascending order."""
        statuses = self._fs.globStatus(self._to_path(f"{self.path}/{prefix}=*"))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch all paths as one string, since a JVM round trip per folder would take seconds.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(map(int, re.findall(rf"/{prefix}=(\d+)[,}}]", listing)))

    def create(self, name: str) -> None:
        """Create the subfolder `name` if it does not exist."""
        self._fs.mkdirs(self._to_path(f"{self.path}/{name}"))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under the subfolder `name`."""
        return self._fs.getContentSummary(
            self._to_path(f"{self.path}/{name}")
        ).getLength()

    def time(self) -> float:
        """Return the folder's modification time in epoch seconds, or 0 if it does not exist."""
        path = self._to_path(self.path)
        exists = self._fs.exists(path)
        return (
            self._fs.getFileStatus(path).getModificationTime() / 1000 if exists else 0
        )

    def set_time(self, epoch_seconds: float) -> None:
        """Set the folder's modification time, creating the folder if needed."""
        self._fs.mkdirs(self._to_path(self.path))
        self._fs.setTimes(self._to_path(self.path), int(1000 * epoch_seconds), -1)

    def publish(self, staging_path: str, name: str) -> None:
        """Move a fully written staging folder to the relative path `name` in a single rename."""
        target = self._to_path(f"{self.path}/{name}")
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._to_path(staging_path), target
        ):
            raise OSError(
                f"cannot publish {self.path}/{name}; is another job writing to it?"
            )

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Yield a unique staging path that is deleted on exit unless it was published.

        Spark readers ignore it because its parent folder's name starts with an underscore.
        """
        path = f"{self.path}/_pending/{uuid4().hex}"
        try:
            yield path
        finally:
            self._fs.delete(self._to_path(path), True)
