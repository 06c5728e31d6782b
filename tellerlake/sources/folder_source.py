"""Spark source that reads every file in a folder.

Spark's built-in file sources skip empty files and names starting with `_` or `.`, and in streaming
mode they read each path only once. Landing folder ingestion must not miss any of these files, so
tasks list and read them through Arrow file systems, and a tick stream triggers each new listing.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import islice
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONTENT_COLUMNS = "file_name string, modified_at timestamp_ntz, content binary"
ENTRY_COLUMNS = (
    "file_name string, modified_at timestamp_ntz, size_bytes bigint, is_folder boolean"
)
_BYTES_PER_BATCH = 8 * 1024 * 1024
_FILES_PER_BATCH = 10_000


class _FileStore:
    """File access under an absolute Hadoop path, using relative names and UTC timestamps."""

    def __init__(self, path: str) -> None:
        self._files, root = fs.FileSystem.from_uri(quote(path, safe="/:@"))
        self._root = root.rstrip("/")

    def entries(self, folder: str) -> Iterator[tuple]:
        """Yield an `ENTRY_COLUMNS` row for each direct child of `folder` ('' for the root)."""
        path = f"{self._root}/{folder}".rstrip("/")
        for entry in self._files.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        ):
            name = entry.path[len(self._root) + 1 :]
            if entry.is_file:
                yield name, self._time(entry), entry.size, False
            elif entry.type == fs.FileType.Directory:
                yield name, None, None, True

    def read(self, name: str, modified_at: datetime) -> bytes | None:
        """Return a file's bytes, or None if it was deleted or overwritten after being listed."""
        try:
            with self._files.open_input_file(f"{self._root}/{name}") as input_file:
                content = input_file.read()
        except FileNotFoundError:
            return None
        entry = self._files.get_file_info(f"{self._root}/{name}")
        return content if entry.is_file and self._time(entry) == modified_at else None

    @staticmethod
    def _time(entry: fs.FileInfo) -> datetime:
        return entry.mtime.astimezone(UTC).replace(tzinfo=None)


def _to_record_batch(rows: list[tuple], **extra_fields: pa.DataType) -> pa.RecordBatch:
    schema = pa.schema(
        {"file_name": pa.string(), "modified_at": pa.timestamp("us"), **extra_fields}
    )
    return pa.record_batch(list(zip(*rows, strict=True)), schema=schema)


class _TickStreamReader(DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"tick": ""}

    def latestOffset(self) -> dict:
        return {"tick": uuid4().hex}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        yield (True,)


class TickDataSource(DataSource):
    """Streaming source that emits a single-row micro-batch on every trigger, with no file I/O."""

    @classmethod
    def name(cls) -> str:
        return "tellerlake_ticks"

    def schema(self) -> str:
        return "tick boolean"

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _TickStreamReader()


def list_folders(
    path: str, folders: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the direct children of the given subfolders as `ENTRY_COLUMNS` batches."""
    store = _FileStore(path)
    names = (name for batch in folders for name in batch["file_name"].to_pylist())
    entries = (entry for name in names for entry in store.entries(name))
    while rows := list(islice(entries, _FILES_PER_BATCH)):
        yield _to_record_batch(rows, size_bytes=pa.int64(), is_folder=pa.bool_())


def read_listed(
    path: str, listed: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the listed files into `CONTENT_COLUMNS` batches of a few megabytes each.

    Files modified after being listed are skipped. The next listing returns their new timestamps.
    """
    store, rows, batch_bytes = _FileStore(path), [], 0
    for file in (row for batch in listed for row in batch.to_pylist()):
        file_key = file["file_name"], file["modified_at"]
        if (content := store.read(*file_key)) is not None:
            rows.append((*file_key, content))
            batch_bytes += len(content)
        if batch_bytes >= _BYTES_PER_BATCH or len(rows) == _FILES_PER_BATCH:
            yield _to_record_batch(rows, content=pa.binary())
            rows, batch_bytes = [], 0
    if rows:
        yield _to_record_batch(rows, content=pa.binary())
