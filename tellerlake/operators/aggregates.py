"""Helpers for aggregations, rollups, shares of totals and unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.bands import bucket


def summarize(
    rows: DataFrame, by: Sequence[str | Column] = (), /, **measures: str
) -> DataFrame:
    """Group by `by` and compute the named SQL aggregates; an empty `by` always returns one row."""
    return rows.groupBy(*by).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def histogram(rows: DataFrame, column: str, width: int) -> DataFrame:
    """Count rows per bucket, sorted ascending with nulls last. Empty buckets are omitted."""
    counts_df = summarize(rows, [bucket(column, width).alias("bucket")], cnt="count(*)")
    return counts_df.orderBy(F.asc_nulls_last("bucket"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labeled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column with each DataFrame's name."""
    return union_all(
        rows.select(F.lit(name).alias(label_col), "*") for name, rows in dfs.items()
    )


def combine_summaries(dfs: Iterable[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Merge summaries with different measures and one row per `by` key. Matching is null-safe."""
    union_df = union_all(dfs)
    measures = {name: f"max({name})" for name in union_df.columns if name not in by}
    return summarize(union_df, by, **measures)


def roll_up(
    df: DataFrame, levels: Mapping[str, Sequence[str]], **measures: str
) -> DataFrame:
    """Roll up a pre-aggregated DataFrame to several levels, labeled in the `level` column.

    Unlike grouping sets, a level with no grouping columns returns a row even when `df` is empty.
    """
    return union_labeled(
        "level", {name: summarize(df, by, **measures) for name, by in levels.items()}
    )


def with_shares(
    df: DataFrame, population_df: DataFrame | None = None, **shares: str
) -> DataFrame:
    """Add each named column's share of its total in `population_df`, which defaults to `df`."""
    sums = ", ".join(f"sum({column}) AS {column}" for column in shares.values())
    totals = (
        (df if population_df is None else population_df)
        .selectExpr(f"struct({sums})")
        .scalar()
    )
    ratios = [
        f"try_divide({col}, _totals.{col}) AS {name}" for name, col in shares.items()
    ]
    return df.withColumn("_totals", totals).selectExpr("*", *ratios).drop("_totals")
