"""Helpers for building small inputs and comparing results."""

import json
import math
import os
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tellerlake.sources.table import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def parametrize_jobs(*names):
    """Parametrize a test by job name. The `result` fixture provides each job's output."""
    return pytest.mark.parametrize("job", names)


def day(day_of_year, **offset):
    """Return midnight on the given day of 2024, plus an optional timedelta offset."""
    return datetime(2024, 1, 1) + timedelta(days=day_of_year - 1, **offset)


def create_arrow_table(spec, rows):
    """Build an Arrow table from dicts, filling missing columns with nulls."""
    schema = pa.schema(
        {column.name: _ARROW_TYPES[column.type] for column in spec.columns}
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_dataframe(spark, spec, rows):
    return spark.createDataFrame(create_arrow_table(spec, rows), spec.ddl)


def append_part_file(data_dir, spec, rows):
    """Append a Parquet part file to an input table to simulate newly arrived data."""
    table_dir = Path(data_dir) / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(create_arrow_table(spec, rows), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_file_atomically(path, text, modified_at):
    """Atomically write a text file with the given modification time."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"{path.name}.part")
    temp_path.write_text(text, encoding="utf-8")
    epoch_seconds = modified_at.replace(tzinfo=UTC).timestamp()
    os.utime(temp_path, (epoch_seconds, epoch_seconds))
    temp_path.replace(path)


def read_input_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_extract_json(*customers):
    return json.dumps({"bank": "Test Bank", "customers": list(customers)})


def make_upload_file_row(name, modified_at, content):
    file_name = f"raw-data/json/{name}.json"
    return {"file_name": file_name, "modified_at": modified_at, "content": content}


def make_document_row(document_id, timestamp, json_data, name=None, **audit_columns):
    return {
        "id": document_id,
        "index_record_ts": timestamp,
        "json_data": json_data,
        "record_count": 0,
        "json_version": "v3.0",
        "_stg_file_name": name or f"file-{document_id}.json",
        "_stg_file_load_ts": timestamp,
        **audit_columns,
    }


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in `data_dir`.

    Spilling is disabled, so a query that exceeds the memory limit fails instead of filling the disk.
    """
    connection = duckdb.connect(config={"temp_directory": "", "memory_limit": "4GB"})
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def arrow_to_tuples(table):
    """Return an Arrow table's rows as tuples."""
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a float tolerance because summation order varies."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted


def _sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_reprs,
        [value for value in row if isinstance(value, float)],
        [v is None for v in row],
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df):
    """Return the column names of each shuffle in a DataFrame's physical plan."""

    def iter_exchange_columns(node):
        if node.nodeName() == "Exchange":
            yield list(node.schema().fieldNames())
        children = node.children()
        for i in range(children.size()):
            yield from iter_exchange_columns(children.apply(i))

    return list(
        iter_exchange_columns(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def is_shuffled_before_reduction(df, location):
    """Return whether a scan of `location` is shuffled before any semi join or partial aggregation."""

    def has_shuffled_scan(node, is_shuffled):
        description = node.simpleString(1000)
        if node.nodeName().startswith("Scan parquet"):
            return (
                is_shuffled
                and location in node.relation().location().rootPaths().toString()
            )
        reduces_rows = "LeftSemi" in description or "functions=[partial_" in description
        is_shuffled = (
            description.startswith("Exchange") or is_shuffled and not reduces_rows
        )
        children = node.children()
        return any(
            has_shuffled_scan(children.apply(i), is_shuffled)
            for i in range(children.size())
        )

    return has_shuffled_scan(
        df._jdf.queryExecution().executedPlan().executedPlan(), False
    )


@contextmanager
def failing_writes(table_name):
    """Make every write to the given table fail, simulating a lost connection."""
    original_write = Table._write

    def write_or_fail(table, *args, **kwargs):
        if table.spec.name == table_name:
            raise OSError(f"made-up failure while writing {table_name}")
        return original_write(table, *args, **kwargs)

    with patch.object(Table, "_write", write_or_fail):
        yield


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
