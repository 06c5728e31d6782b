"""Enforce table spec constraints: types, defaults, required columns and keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.operators.aggregates import summarize
from tellerlake.schema.declaration import TableSpec

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_ROW_NUMBER_MASK = 2**33 - 1
_MAX_TASKS = 2**24


class ConstraintViolation(ValueError):
    """Raised when rows violate a table constraint."""


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply the declared defaults and types, drop undeclared columns and add `reject_reason`.

    Values that fail to cast become null. `reject_reason` names the first required column that is
    null after casting, or is null for a valid row.
    """
    typed_cols = []
    for column in spec.columns:
        value = F.expr(f"try_cast({column.name} AS {column.type})")
        if column.default is not None:
            default = F.lit(column.default).cast(column.type)
            value = F.when(F.isnull(column.name), default).otherwise(value)
        typed_cols.append(value.alias(column.name))
    null_checks = [f"if({name} IS NULL, '{name}', NULL)" for name in spec.required]
    reason_expr = (
        f"coalesce({', '.join([*null_checks, 'string(NULL)'])}) AS reject_reason"
    )
    return df.select(*typed_cols).selectExpr("*", reason_expr)


def require_filled(
    df: DataFrame, columns: Sequence[str], where: str = "true"
) -> DataFrame:
    """Add lazy checks that fail the job if a row matching `where` has a null in `columns`."""
    error_template = "raise_error('required column {} is null')"
    checked_cols = {
        name: F.expr(
            f"coalesce({name}, if({where}, {error_template.format(name)}, NULL))"
        )
        for name in columns
    }
    return df.withColumns(checked_cols) if checked_cols else df


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `ConstraintViolation` if the DataFrame contains duplicate keys."""
    duplicate = summarize(df, keys, copies="count(*)").filter("copies > 1").first()
    if duplicate:
        raise ConstraintViolation(f"key is not unique: {duplicate.asDict()}")


def with_surrogate_id(
    df: DataFrame, id_col: str, start: int = 1, step: int = 1
) -> DataFrame:
    """Add unique, unordered, non-consecutive ids from `start` upwards without a shuffle.

    Ids are interleaved across partitions instead of allocated in blocks of 2**33. The range used
    therefore grows with the rows per partition, and incremental loads can keep resuming from the
    maximum id. A retried task only reuses ids from its own partition.
    """
    row_index = f"(monotonically_increasing_id() & {_ROW_NUMBER_MASK})"
    offset = f"({row_index} * {_MAX_TASKS} + spark_partition_id())"
    return df.selectExpr("*", f"{start:d} + {step:d} * {offset} AS {id_col}")
