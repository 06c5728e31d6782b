"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from tellerlake.session import overridden
from tellerlake.sources.folders import Folder

# By default, Parquet buffers 100 rows before checking their size, and Spark reads thousands per
# batch. Small row groups limit memory use in both cases when each row holds an entire file.
_LARGE_VALUE_OPTIONS = {
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "10",
}
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _scratch_root(spark: SparkSession) -> str:
    """Our part of the shared folder that `spark.checkpoint.dir` names.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tellerlake-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tellerlake"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch folder."""
    return f"{_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def write_counted(
    rows: DataFrame, save: Callable[[DataFrame], None], where: str = "true"
) -> int:
    """Write `rows` with `save` and count the rows matching `where` in the same pass."""
    observation = Observation()
    save(rows.observe(observation, F.expr(f"count_if({where}) AS rows")))
    return observation.get["rows"]


def parquet_writer(rows: DataFrame, large_values: bool = False) -> DataFrameWriter:
    """Return a Parquet writer, tuned for multi-megabyte values if `large_values` is set."""
    return rows.write.format("parquet").options(
        **(_LARGE_VALUE_OPTIONS if large_values else {})
    )


def stash(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the scratch folder and read it back, truncating its lineage.

    This gives Spark accurate size statistics, so a join can broadcast a small result or split the
    other side's skewed partitions against a large one. The files are retained for later reads.
    """
    path = scratch_path(rows.sparkSession, "stash")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Workspace:
    """Scratch storage for the intermediate tables of a multi-step computation. See `workspace`."""

    def __init__(self, folder: str) -> None:
        self._folder = folder

    def keep_counted(
        self, rows: DataFrame, where: str = "true"
    ) -> tuple[DataFrame, int]:
        """Materialize `rows` like `keep`, and also return the number of rows matching `where`."""
        spark = rows.sparkSession
        path = f"{self._folder}/{uuid4().hex}"
        with overridden(spark, {_DROP_SHUFFLE_FILES: "true"}):
            count = write_counted(rows, lambda df: df.write.parquet(path), where)
        return spark.read.schema(rows.schema).parquet(path), count

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` like `stash`, for the lifetime of the workspace.

        The step's shuffle files are cleaned up immediately.
        """
        return self.keep_counted(rows)[0]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace that is deleted on exit. Use `stash` for results that must outlive it."""
    with Folder(spark, _scratch_root(spark)).temporary() as folder:
        yield Workspace(folder)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` like `stash`, deleting the files when the context exits."""
    with workspace(rows.sparkSession) as scratch:
        yield scratch.keep(rows)
