"""Unpivot or profile any table into a fixed schema for display and monitoring clients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType

from tellerlake.operators.aggregates import summarize


def unpivot_report(df: DataFrame) -> DataFrame:
    """Unpivot a small report to one row per cell, with a 1-based `row_pos` in its sort order.

    Strings go in `text_value`. Numbers and booleans (as 1 or 0) go in `number_value`.
    """
    stack_args = []
    for name, dtype in df.dtypes:
        text_expr, number_expr = (name, "NULL") if dtype == "string" else ("NULL", name)
        stack_args.append(f"'{name}', string({text_expr}), double({number_expr})")
    numbered_df = df.coalesce(1).selectExpr(
        "*", "monotonically_increasing_id() + 1 AS row_pos"
    )
    return numbered_df.selectExpr(
        "int(row_pos)",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, text_value, number_value)",
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column: `row_count`, `filled` (non-null), `distinct_values` and numeric `total`.

    Doubles get no distinct count, since it would be sensitive to floating-point rounding.
    """
    profile_exprs = []
    for field in df.schema:
        name, dtype = field.name, field.dataType
        distinct_expr = (
            "NULL" if isinstance(dtype, DoubleType) else f"count(DISTINCT {name})"
        )
        total_expr = (
            f"sum(double({name}))" if isinstance(dtype, NumericType) else "NULL"
        )
        profile_exprs.append(
            f"""struct('{name}' AS column_name, count(*) AS row_count, count({name}) AS filled,
                       bigint({distinct_expr}) AS distinct_values, double({total_expr}) AS total)"""
        )
    return summarize(df, profile=f"array({', '.join(profile_exprs)})").select(
        F.inline("profile")
    )
