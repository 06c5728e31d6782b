"""Landing zone sources, backed by a folder or by a table with one row per file arrival event.

Both report arrivals by `file_name` and `modified_at`, in batch or streaming mode, and read the
content of the files that a load requests.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.operators.aggregates import summarize, union_all
from tellerlake.operators.joins import fits_broadcast, semi_join
from tellerlake.operators.parsing import has_too_few_splits
from tellerlake.operators.ranking import latest_per_key
from tellerlake.schema.declaration import TableSpec
from tellerlake.schema.tables import FILE_KEY
from tellerlake.sources.folder_source import (
    CONTENT_COLUMNS,
    ENTRY_COLUMNS,
    TickDataSource,
    list_folders,
    read_listed,
)
from tellerlake.sources.folders import Folder
from tellerlake.sources.inputs import LANDING_FILES, stream_parquet
from tellerlake.sources.scratch import Workspace, stash, workspace

_BYTES_PER_TASK = 128 * 1024 * 1024


@dataclass(frozen=True)
class FileFilter:
    """Case-sensitive filter on file name prefix and suffixes."""

    prefix: str = ""
    suffixes: tuple[str, ...] = ("",)

    def matches(self) -> Column:
        """Return a predicate that is true when `file_name` matches the filter."""
        name = F.col("file_name")
        return name.startswith(self.prefix) & reduce(
            or_, map(name.endswith, self.suffixes)
        )


ALL_FILES = FileFilter()
JSON_EXTRACTS = FileFilter("raw-data/json/", (".json",))
CSV_EXTRACTS = FileFilter("raw-data/csv/", (".csv",))


@dataclass(frozen=True)
class Landing(ABC):
    """Base class for reading the files at `path` that match the `wanted` filter."""

    spark: SparkSession
    path: str
    wanted: FileFilter = JSON_EXTRACTS

    @abstractmethod
    def arrivals(self, streaming: bool = False) -> DataFrame:
        """Return arrival events for matching files, possibly with duplicates.

        Events include at least `file_name` and `modified_at`. In streaming mode, pass each
        micro-batch to `announced` to get its events.
        """

    @contextmanager
    def announced(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the arrival events for a micro-batch, valid until the context exits."""
        yield batch_df

    @abstractmethod
    def open(
        self, arrivals_df: DataFrame, subset_df: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per file in a batch of arrivals, including its `content`.

        `subset_df` restricts the result to a subset of these files. It must list each file once,
        without content.
        """

    @abstractmethod
    def listing(self) -> DataFrame:
        """List every file once, ignoring the filter, with `size_bytes` instead of `content`."""

    def files(self) -> DataFrame:
        """Return one row per matching file, including its content."""
        return self.open(self.arrivals())


@dataclass(frozen=True)
class LandingTable(Landing):
    """Landing zone backed by a Parquet table of arrival events that include file content.

    The table may contain duplicate events unless `spec` declares a key.
    """

    spec: TableSpec = LANDING_FILES

    def arrivals(self, streaming: bool = False) -> DataFrame:
        if streaming:
            return stream_parquet(self.spark, self.path, self.spec.ddl).filter(
                self.wanted.matches()
            )
        return self._notices().filter(self.wanted.matches())

    def open(
        self, arrivals_df: DataFrame, subset_df: DataFrame | None = None
    ) -> DataFrame:
        """Deduplicate arrivals by file name and modification time.

        If the duplicate keys fit in a broadcast, only their rows are shuffled. A table with so few
        splits that most cores would be idle is repartitioned regardless.
        """
        needs_repartition = has_too_few_splits(arrivals_df)
        if subset_df is not None:
            arrivals_df = semi_join(arrivals_df, subset_df.select(*FILE_KEY))
        if needs_repartition:
            arrivals_df = arrivals_df.repartition(
                self.spark.sparkContext.defaultParallelism, *FILE_KEY
            )
        if self.spec.key:
            return arrivals_df
        counts_df = summarize(arrivals_df, FILE_KEY, notices="count(*)")
        duplicate_keys_df = counts_df.filter("notices > 1").select(*FILE_KEY)
        if needs_repartition or not fits_broadcast(duplicate_keys_df):
            return latest_per_key(arrivals_df, FILE_KEY, FILE_KEY)
        unique_df, duplicates_df = (
            arrivals_df.join(F.broadcast(duplicate_keys_df), list(FILE_KEY), join_type)
            for join_type in ("left_anti", "left_semi")
        )
        return unique_df.union(latest_per_key(duplicates_df, FILE_KEY, FILE_KEY))

    def listing(self) -> DataFrame:
        size_expr = "bigint(octet_length(content)) AS size_bytes"
        return self._notices().selectExpr(*FILE_KEY, size_expr).distinct()

    def _notices(self) -> DataFrame:
        return self.spark.read.schema(self.spec.ddl).parquet(self.path)


class LandingFolder(Landing):
    """Landing zone backed by a folder, with relative file names and UTC timestamps.

    Empty and hidden files are included, and an overwritten path is treated as a new file.
    Producers should therefore upload with a suffix that the filter excludes, then rename.
    """

    def arrivals(self, streaming: bool = False) -> DataFrame:
        """List the matching files, or return a tick stream in streaming mode.

        Each tick triggers a full listing, from which the load selects the new files.
        """
        if streaming:
            self.spark.dataSource.register(TickDataSource)
            return self.spark.readStream.format(TickDataSource.name()).load()
        return self.listing().filter(self.wanted.matches())

    @contextmanager
    def announced(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        with workspace(self.spark) as scratch:
            yield self._walk(scratch).filter(self.wanted.matches())

    def open(
        self, arrivals_df: DataFrame, subset_df: DataFrame | None = None
    ) -> DataFrame:
        """Read files with a partition count based on total size, shuffling only the file keys."""
        files_df = arrivals_df if subset_df is None else subset_df
        total_bytes = files_df.selectExpr("nvl(sum(size_bytes), 0)").first()[0]
        num_tasks = max(
            total_bytes // _BYTES_PER_TASK, self.spark.sparkContext.defaultParallelism
        )
        file_keys_df = files_df.select(*FILE_KEY).repartition(num_tasks)
        return file_keys_df.mapInArrow(
            partial(read_listed, self._root()), CONTENT_COLUMNS
        )

    def listing(self) -> DataFrame:
        with workspace(self.spark) as scratch:
            return stash(self._walk(scratch))

    def _walk(self, scratch: Workspace) -> DataFrame:
        """List the folder breadth-first, distributing each level's directories across tasks."""
        list_level = partial(list_folders, self._root())
        level_dfs = []
        folders_df = self.spark.range(1, numPartitions=1).selectExpr("'' AS file_name")
        num_folders = 1
        while num_folders:
            listing_df = folders_df.mapInArrow(list_level, ENTRY_COLUMNS)
            entries_df, num_folders = scratch.keep_counted(listing_df, "is_folder")
            level_dfs.append(entries_df.filter("NOT is_folder").drop("is_folder"))
            num_tasks = min(
                max(num_folders, 1), self.spark.sparkContext.defaultParallelism
            )
            folders_df = (
                entries_df.filter("is_folder")
                .select("file_name")
                .repartition(num_tasks)
            )
        return union_all(level_dfs)

    def _root(self) -> str:
        return Folder(self.spark, self.path).qualified()
