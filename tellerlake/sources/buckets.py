"""Bucketed Parquet directories that Spark can join on the bucket key without a shuffle.

Spark keeps bucketing metadata only in its catalog, so a directory is temporarily registered as a
table to write or open it. The table is external, so dropping it does not delete the files.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tellerlake.session import with_settings
from tellerlake.sources.scratch import write_counted

BYTES_PER_BUCKET = 128 * 1024 * 1024
# A single task sorts each bucket, and rows take about 10x their on-disk size in memory.
INPUT_BYTES_PER_TASK = 16 * 1024 * 1024
MAX_BUCKETS_BY_SIZE = 10_000
_UNKNOWN_SIZE = 2**63 - 1
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def bucket_count(rows: DataFrame) -> int:
    """Return 1 if the input fits in one bucket, otherwise at least the shuffle partition count.

    Fewer buckets would shuffle rows already partitioned by key back into a few tasks.
    The count scales up when the session has too few shuffle partitions for the input size.
    """
    size = _input_bytes(rows)
    if size < BYTES_PER_BUCKET:
        return 1
    return max(_task_count_for_size(size), _shuffle_partitions(rows.sparkSession))


def task_count(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, scaled up if too low for the input size."""
    return max(
        _task_count_for_size(_input_bytes(rows)), _shuffle_partitions(rows.sparkSession)
    )


def with_scaled_shuffle_partitions(rows: DataFrame) -> DataFrame:
    """Return `rows` with more shuffle partitions if the session has too few for the input size.

    Derived DataFrames inherit the setting. `repartition` is not a substitute: before a ranking
    window it would send all rows of a hot key to one task, and afterwards it is too late to help.
    """
    required_partitions = _task_count_for_size(_input_bytes(rows))
    if required_partitions <= _shuffle_partitions(rows.sparkSession):
        return rows
    return with_settings(rows, {_SHUFFLE_PARTITIONS: str(required_partitions)})


def _input_bytes(rows: DataFrame) -> int:
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


def _task_count_for_size(size: int) -> int:
    return (
        min(size // INPUT_BYTES_PER_TASK + 1, MAX_BUCKETS_BY_SIZE)
        if size < _UNKNOWN_SIZE
        else 1
    )


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


@dataclass(frozen=True)
class BucketedFolder:
    """A Parquet directory at `path`, hash-partitioned by `key` into `count` bucket files."""

    spark: SparkSession
    path: str
    ddl: str
    key: str
    count: int

    def write(self, rows: DataFrame) -> int:
        """Write the new directory, sorted by key for data skipping, and return the row count."""
        # Omitting the partition count lets Spark reuse an existing partitioning on the key.
        count_args = (
            ()
            if self.count == _shuffle_partitions(rows.sparkSession)
            else (self.count,)
        )
        with self._passing_name() as temp_table:

            def save(df: DataFrame) -> None:
                writer = df.write.bucketBy(self.count, self.key).sortBy(self.key)
                writer.saveAsTable(temp_table, "parquet", path=self.path)

            return write_counted(rows.repartition(*count_args, self.key), save)

    def read(self) -> DataFrame:
        """Read the directory as a bucketed table so Spark knows it is partitioned by the key."""
        with self._passing_name() as temp_table:
            self.declare(temp_table)
            return self.spark.table(temp_table)

    def declare(self, name: str) -> None:
        """Register the directory as external table `name` if that table does not already exist."""
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({self.ddl}) USING parquet
                CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS LOCATION '{location}'"""
        )

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        temp_table = f"tellerlake_{uuid4().hex}"
        try:
            yield temp_table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")
