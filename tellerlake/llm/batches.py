"""Helpers for passing columns to Python workers in size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

T = TypeVar("T")

BATCH_BYTES = 4 * 1024 * 1024
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless it is already configured.

    Text takes ten times the memory as Python objects, so Spark's 64 MB default is too large.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Stream each partition through `function`, which yields sequences of output columns."""
    _limit_batch_size(rows.sparkSession)
    arrow_schema = pa.schema(list(to_arrow_type(DataType.fromDDL(schema))))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in function(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Map each group to output columns with `function`. The caller must bound the group size."""
    _limit_batch_size(rows.sparkSession)
    arrow_schema = pa.schema(list(to_arrow_type(DataType.fromDDL(schema))))
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(list(function(group)), schema=arrow_schema), schema
    )


def apply_arrow_udf(
    spark: SparkSession,
    function: Callable[..., Any],
    return_type: str,
    *input_columns: Column | str,
) -> Column:
    """Apply `function` as a UDF that takes Arrow arrays and returns an array or a list of values.

    Only `input_columns` are sent to Python; all other columns stay in the JVM.
    """
    _limit_batch_size(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(*arrays: pa.Array) -> pa.Array:
        result = pa.array(function(*arrays), arrow_type)
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        return result

    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF twice.
    return F.arrow_udf(run, return_type).asNondeterministic()(*input_columns)


def with_struct_fields(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns of the same names."""
    temp_name = unique_column_name(rows, "record")
    rows = rows.withColumn(temp_name, struct_column)
    fields = rows.schema[temp_name].dataType.fieldNames()
    return rows.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def text_bytes(column_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit("")).cast("binary")


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode an array of `text_bytes` values to strings, replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def chunk_by_size(
    items: Iterable[T], get_size: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Yield chunks of consecutive items, ending each once its total size reaches `target_size`."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += get_size(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a single NumPy array."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.Array:
    """Split `values` into lists of the given lengths; the inverse of `flatten_lists`."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    return flatten_lists(vectors).astype(np.float64).reshape(len(vectors), -1)
