"""Stored tables: plain Parquet folders, written to a temporary path and committed by rename.

::

    <table>/generation=2/batch=7/part-*.parquet
                         batch=8/part-*.parquet

Appending adds a batch to the latest generation, and replacing starts a new generation. Both are
atomic, and files are never modified or deleted, so a job can safely fail at any point and a
running query keeps a consistent snapshot. Only one application may write at a time.

Upserted tables are merge-on-read: the first batch is the base, and later batches are changes that
supersede some of its rows. The base is never shuffled: small changes are broadcast, and a large
base is bucketed. A table with `large_groups` is the exception. It is not bucketed, but even large
changes to it have few distinct keys, and it is shuffled only if there are too many to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from threading import Lock, RLock
from weakref import WeakValueDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.operators.constraints import require_filled, require_unique
from tellerlake.operators.joins import fits_broadcast
from tellerlake.schema.declaration import TableSpec
from tellerlake.sources.buckets import (
    BucketedFolder,
    bucket_count,
    with_scaled_shuffle_partitions,
)
from tellerlake.sources.folders import Folder
from tellerlake.sources.scratch import parquet_writer, write_counted

COMPACT_AFTER_BATCHES = 64
# The base is rewritten only once the changes reach this fraction of its size. This bounds write
# amplification regardless of table size.
COMPACTION_THRESHOLD = 0.25
# Broadcast the changed keys when the change files total at most this many bytes.
SMALL_CHANGES_BYTES = 16 * 1024 * 1024
# Explicit batch paths give Spark accurate sizes. Above this limit, listing all batches is faster.
_MAX_NAMED_FOLDERS = 256

_NOT_SUPERSEDED = """
    SELECT /*+ {strategy}(newest) */ {columns} FROM {rows}
    LEFT ANTI JOIN (SELECT {key} AS _key, max(batch) AS _batch FROM {changes} GROUP BY 1) AS newest
    ON {key} = _key AND batch < _batch"""

_WRITE_LOCKS: WeakValueDictionary = WeakValueDictionary()
_WRITE_LOCKS_GUARD = Lock()


class Table:
    """A declared table at `path`. Once registered as `sql_name`, every write updates that view."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        sql_name: str | None = None,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.sql_name = sql_name
        self.folder = Folder(spark, path)
        # Streams in one application share tables, such as the refresh log, so lock writes by path.
        with _WRITE_LOCKS_GUARD:
            self._writing = _WRITE_LOCKS.setdefault(path, RLock())

    def generation(self) -> int:
        """Return the current generation number, which increases whenever the table is rewritten."""
        return self._state()[0]

    def batches(self) -> list[int]:
        """Return the table's current batch numbers. Numbering continues across generations."""
        return self._state()[1]

    def exists(self) -> bool:
        """Return whether the table has ever been written, even if it is empty."""
        return bool(self.batches())

    def current_folder(self) -> str:
        """Return the data path for external tools. Upserted tables keep superseded rows there."""
        return self._path(self.generation())

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty if the table was never written."""
        generation, batches = self._state()
        if not (self.spec.replace_by and batches):
            return self._scan(generation, batches).drop("batch")
        bucketed = self._bucketed_base(generation, batches)
        base_df = (
            bucketed.read()
            if bucketed
            else self._scan(generation, batches[:1]).drop("batch")
        )
        if len(batches) == 1:
            return base_df
        query = self._current_rows(
            generation, batches, ["{base}", "{changes}"], "{changes}"
        )
        base_df = base_df.withColumn("batch", F.lit(batches[0]))
        return self.spark.sql(
            query, base=base_df, changes=self._changes(generation, batches)
        )

    def read_batches(self, batches: Sequence[int]) -> DataFrame:
        """Read the rows written in the given consecutive batches."""
        return self._scan(self.generation(), batches).drop("batch")

    def read_stream(self) -> DataFrame:
        """Stream the current generation's existing and future rows, with their `batch` column."""
        generation = self.generation()
        self.folder.create(f"generation={generation}")
        reader = self.spark.readStream.schema(f"{self.spec.ddl}, batch bigint")
        return reader.parquet(self._path(generation))

    def as_stored(self) -> DataFrame:
        """Read the latest batch with the schema of its files rather than the declared schema."""
        generation, batches = self._state()
        if not batches:
            return self.read()
        return self.spark.read.parquet(f"{self._path(generation)}/batch={batches[-1]}")

    def append(self, rows: DataFrame, batch: int | None = None) -> int:
        """Append `rows` as a batch, by default the next one, and return the row count."""
        if self.spec.auto_compact or self.spec.replace_by:
            self._compact_if_due()
        return self._write(rows, batch, replace=False)

    def replace(self, rows: DataFrame, batch: int | None = None) -> int:
        """Overwrite the table with `rows` and return the row count."""
        return self._write(rows, batch, replace=True)

    def adopt(
        self, path: str, count: int, batch: int | None = None, replace: bool = False
    ) -> None:
        """Commit `count` rows staged under `folder.temporary()` by renaming `path` into the table.

        An empty batch is skipped, unless it creates or replaces the table or `batch` is given.
        """
        if self.spec.key and count > 1:
            require_unique(
                self.spark.read.schema(self.spec.ddl).parquet(path), self.spec.key
            )
        with self._writing:
            generation, batches = self._state()
            if batches and not (count or replace) and batch is None:
                return
            if replace and batches:
                generation += 1
            if batch is None:
                batch = max(batches, default=0) + 1
            self.folder.publish(path, f"generation={generation}/batch={batch}")
            if self.sql_name and self.spark.catalog.tableExists(self.sql_name):
                self.register()

    def truncate(self) -> None:
        """Replace the table with an empty one."""
        self.replace(self.read_batches([]))

    def compact(self) -> None:
        """Rewrite the table as a single batch, dropping superseded rows."""
        with self._writing:
            batches = self.batches()
            if len(batches) > 1:
                self.replace(self.read(), batches[-1])

    def retired_folders(self) -> list[str]:
        """List obsolete folders, which the table's owner can delete once no query reads them."""
        current = self.generation()
        old_generations = [
            number for number in self.folder.numbered("generation") if number < current
        ]
        old_merge_paths = [
            f"{self._path(current)}/{self._merged(n)}"
            for n in self._merges(current)[:-1]
        ]
        return [*map(self._path, old_generations), *old_merge_paths]

    def register(self) -> None:
        """Create or replace the catalog view `sql_name`, which returns the same rows as `read`."""
        generation, batches = self._state()
        scan_sql = (
            f"SELECT * FROM parquet.`{self.folder.qualified()}/generation={generation}`"
        )
        query = f"SELECT {', '.join(self.spec.names)} FROM ({scan_sql} WHERE batch <= {batches[-1]})"
        if self.spec.replace_by and len(batches) > 1:
            base_sql = f"({scan_sql} WHERE batch = {batches[0]})"
            changes_sql = (
                f"({scan_sql} WHERE batch BETWEEN {batches[1]} AND {batches[-1]})"
            )
            if bucketed := self._bucketed_base(generation, batches):
                name = f"{self.sql_name}_base_{sha256(bucketed.path.encode()).hexdigest()[:12]}"
                bucketed.declare(name)
                base_sql = f"(SELECT *, {batches[0]} AS batch FROM {name})"
            query = self._current_rows(
                generation, batches, [base_sql, changes_sql], changes_sql
            )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name} AS {query}")

    def _state(self) -> tuple[int, list[int]]:
        for generation in reversed(self.folder.numbered("generation")):
            if batches := self.folder.numbered(f"generation={generation}/batch"):
                return generation, batches
        return 1, []

    def _path(self, generation: int) -> str:
        return f"{self.folder.path}/generation={generation}"

    def _scan(self, generation: int, batches: Sequence[int]) -> DataFrame:
        schema = f"{self.spec.ddl}, batch bigint"
        if not batches:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0"
            )
        base_path = self._path(generation)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        if len(batches) > _MAX_NAMED_FOLDERS:
            return reader.parquet(base_path).filter(
                f"batch BETWEEN {batches[0]} AND {batches[-1]}"
            )
        return reader.parquet(*(f"{base_path}/batch={batch}" for batch in batches))

    def _bucketed_base(
        self, generation: int, batches: Sequence[int]
    ) -> BucketedFolder | None:
        """Return the bucketed base, or None if it lacks the empty `buckets=<n>` marker folder."""
        base_dir = f"generation={generation}/batch={batches[0]}"
        bucket_counts = self.folder.numbered(f"{base_dir}/buckets")
        return (
            self._in_buckets(f"{self.folder.path}/{base_dir}", bucket_counts[0])
            if bucket_counts
            else None
        )

    def _in_buckets(self, path: str, count: int) -> BucketedFolder:
        path = Folder(self.spark, path).qualified()
        return BucketedFolder(
            self.spark, path, self.spec.ddl, self.spec.replace_by, count
        )

    @staticmethod
    def _merged(last_batch: int | str) -> str:
        return f"_merged/through={last_batch}"

    def _merges(self, generation: int) -> list[int]:
        """Return the last batch number covered by each folder of merged changes."""
        return self.folder.numbered(f"generation={generation}/_merged/through")

    def _changes(self, generation: int, batches: Sequence[int]) -> DataFrame:
        merges = [batch for batch in self._merges(generation) if batch <= batches[-1]]
        last_merged = max(merges, default=batches[0])
        unmerged_df = self._scan(
            generation, [batch for batch in batches if batch > last_merged]
        )
        if not merges:
            return unmerged_df
        reader = self.spark.read.schema(self.spec.ddl)
        merged_df = reader.parquet(
            f"{self._path(generation)}/{self._merged(last_merged)}"
        )
        return unmerged_df.unionByName(
            merged_df.withColumn("batch", F.lit(last_merged))
        )

    def _sizes(self, generation: int, batches: Sequence[int]) -> tuple[int, int]:
        """Return the sizes in bytes of the base and of everything written after it."""
        base_bytes = self.folder.size(f"generation={generation}/batch={batches[0]}")
        return base_bytes, self.folder.size(f"generation={generation}") - base_bytes

    def _has_few_changed_keys(self, generation: int, batches: Sequence[int]) -> bool:
        if self._sizes(generation, batches)[1] <= SMALL_CHANGES_BYTES:
            return True
        return self.spec.large_groups and fits_broadcast(
            self._changes(generation, batches).select(self.spec.replace_by).distinct()
        )

    def _current_rows(
        self,
        generation: int,
        batches: Sequence[int],
        relations: Sequence[str],
        changes: str,
    ) -> str:
        """Build SQL selecting the rows of `relations` not superseded by a later row of `changes`."""
        can_broadcast = self._has_few_changed_keys(generation, batches)
        params = {
            "strategy": "BROADCAST" if can_broadcast else "SHUFFLE_HASH",
            "columns": ", ".join(self.spec.names),
            "key": self.spec.replace_by,
            "changes": changes,
        }
        return " UNION ALL ".join(
            _NOT_SUPERSEDED.format(rows=relation, **params) for relation in relations
        )

    def _compact_if_due(self) -> None:
        """Limit the files to read by merging the changes, or fully compacting if they are large."""
        with self._writing:
            generation, batches = self._state()
            last_merged = max(self._merges(generation), default=0)
            if sum(batch >= last_merged for batch in batches) < COMPACT_AFTER_BATCHES:
                return
            base_bytes, change_bytes = self._sizes(generation, batches)
            if (
                change_bytes >= COMPACTION_THRESHOLD * base_bytes
                or not self.spec.replace_by
            ):
                return self.compact()
            query = self._current_rows(generation, batches, ["{changes}"], "{changes}")
            latest_df = self.spark.sql(
                query, changes=self._changes(generation, batches)
            )
            with self.folder.temporary() as path:
                parquet_writer(
                    latest_df.hint("rebalance"), self.spec.large_values
                ).save(path)
                self.folder.publish(
                    path, f"generation={generation}/{self._merged(batches[-1])}"
                )

    def _write(self, rows: DataFrame, batch: int | None, replace: bool) -> int:
        rows = self._laid_out(rows)
        is_base = self.spec.replace_by and (replace or not self.exists())
        num_buckets = (
            bucket_count(rows) if is_base and not self.spec.large_groups else 1
        )
        if num_buckets > 1:
            rows = with_scaled_shuffle_partitions(rows)

        def write_parquet(df: DataFrame) -> None:
            parquet_writer(df, self.spec.large_values).save(path)

        with self.folder.temporary() as path:
            if num_buckets > 1:
                row_count = self._in_buckets(path, num_buckets).write(rows)
                if row_count:
                    Folder(self.spark, path).create(f"buckets={num_buckets}")
                else:
                    # Empty buckets produce no files, but a view needs one to infer the schema.
                    parquet_writer(rows.limit(0)).save(path, mode="append")
            else:
                row_count = write_counted(rows, write_parquet)
            self.adopt(path, row_count, batch, replace)
        return row_count

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        rows = require_filled(rows.selectExpr(*self.spec.names), self.spec.required)
        if not self.spec.cluster_by:
            return rows
        # Partition by the key too, so a skewed clustering value still spreads over several files.
        sort_columns = [
            *self.spec.cluster_by,
            *(self.spec.key or [F.xxhash64(*self.spec.names)]),
        ]
        return rows.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
