"""Idempotent writes: append rows with new keys and upsert newer versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tellerlake.operators.joins import anti_join, semi_join
from tellerlake.sources.buckets import with_scaled_shuffle_partitions
from tellerlake.sources.table import Table

IS_NEWER = "replaced IS NULL OR version > replaced.version"


def filter_new_rows(table: Table, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose `keys` are not in the table yet."""
    return anti_join(rows, table.read().select(*keys)) if table.exists() else rows


def append_new(table: Table, rows: DataFrame, keys: Sequence[str]) -> int:
    """Append the rows whose `keys` are not in the table yet and return the number written."""
    return table.append(filter_new_rows(table, rows, keys))


def with_replaced(
    table: Table, rows: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a `replaced` struct with the existing row's version and `extra_cols`, or null if new.

    Expects one input row per key. Only existing rows with matching keys are shuffled.
    """
    key = table.spec.replace_by
    rows = with_scaled_shuffle_partitions(rows)
    existing_df = (
        semi_join(table.read(), rows.select(key)) if table.exists() else table.read()
    )
    existing_df = existing_df.selectExpr(
        key, f"struct({', '.join([*extra_cols, 'version'])}) AS replaced"
    )
    return rows.join(existing_df, key, "left")


def filter_newer_rows(
    table: Table, rows: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the rows with a new key or a higher `version`, with the `replaced` struct added."""
    return with_replaced(table, rows, extra_cols).filter(IS_NEWER)


def upsert(table: Table, rows: DataFrame, batch_id: int | None = None) -> int:
    """Upsert the rows with a new key or a higher version and return the number written.

    Only those rows are written, and only the key and version columns of existing rows are read.
    """
    return table.append(
        filter_newer_rows(table, rows) if table.exists() else rows, batch_id
    )
