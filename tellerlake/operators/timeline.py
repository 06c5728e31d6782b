"""Skew-resistant window functions that avoid processing a key's whole history in one task.

Each key's history is split into hourly buckets, which are processed independently and then combined
using one or two boundary rows each. The largest window partition is therefore a key's busiest hour
or two rows per calendar hour, even if that key accounts for most of the table.

Both operators expect at most one row per key and non-null timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def with_neighbours(
    df: DataFrame, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add `previous` and `next` structs with the lag and lead of `time_col` and `columns` per key."""
    row_struct = f"struct({', '.join([time_col, *columns])})"
    hour_window = f"OVER (PARTITION BY {key}, _hour ORDER BY {time_col})"
    inner_hour_expr = "if(previous IS NULL OR next IS NULL, NULL, _hour)"
    boundary_window = f"OVER (PARTITION BY {key}, _inner_hour ORDER BY {time_col})"
    return (
        _with_hour(df, time_col)
        .selectExpr(
            "*",
            f"lag({row_struct}) {hour_window} AS previous",
            f"lead({row_struct}) {hour_window} AS next",
        )
        .selectExpr("*", f"{inner_hour_expr} AS _inner_hour")
        .selectExpr(
            *df.columns,
            f"coalesce(previous, lag({row_struct}) {boundary_window}) AS previous",
            f"coalesce(next, lead({row_struct}) {boundary_window}) AS next",
        )
    )


def with_running_count(
    df: DataFrame,
    key: str,
    time_col: str,
    count: str,
    output_col: str,
    backwards: bool = False,
) -> DataFrame:
    """Add `output_col`, the inclusive running total of the integer column `count` per key.

    With `backwards`, sum from the current row to the key's last row instead.
    """
    order_by = f"ORDER BY {time_col} {'DESC' if backwards else 'ASC'}"
    hour_partition = f"PARTITION BY {key}, _hour"
    boundary_window = f"PARTITION BY {key}, if(_opens_hour, NULL, _hour) {order_by}"
    return (
        _with_hour(df, time_col)
        .selectExpr(
            "*",
            f"row_number() OVER ({hour_partition} {order_by}) = 1 AS _opens_hour",
            f"sum({count}) OVER ({hour_partition} {order_by}) AS _so_far",
            f"sum({count}) OVER ({hour_partition}) AS _in_hour",
        )
        .selectExpr(
            "*",
            f"if(_opens_hour, sum(_in_hour) OVER ({boundary_window}) - _in_hour, 0) AS _before",
        )
        .selectExpr(
            *df.columns,
            f"_so_far + sum(_before) OVER ({hour_partition}) AS {output_col}",
        )
    )


def _with_hour(df: DataFrame, time_col: str) -> DataFrame:
    return df.selectExpr(
        "*", f"unix_date(date({time_col})) * 24L + hour({time_col}) AS _hour"
    )
