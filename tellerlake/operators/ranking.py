"""Top-N selection per key and ranking within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tellerlake.operators.aggregates import summarize
from tellerlake.sources.scratch import Workspace


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count: int, rank_col: str
) -> DataFrame:
    """Return the top `count` rows per key by descending `order`, numbered from 1 in `rank_col`.

    Null keys are grouped together, and nulls sort last. Spark applies the limit in every task
    before the shuffle, so even a heavily skewed key sends few rows to its reducer.
    """
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in order)
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{rank_expr} AS {rank_col}").filter(
        f"{rank_col} <= {count:d}"
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the single row with the highest `order` values."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_col: str,
    value_col: str,
    weight: str,
    output_col: str,
    workspace: Workspace,
) -> DataFrame:
    """Add `output_col`, the sum of `weight` over the group's rows with a smaller `value_col`.

    Expects one row per `group_col` and `value_col`, and no nulls in `group_col`.

    A plain window would put each group in a single task. Instead, rows are range-partitioned and
    summed within each partition, and only the partition totals are accumulated per group.
    """
    partitioned_df = df.repartitionByRange(group_col, value_col)
    partitioned_df = workspace.keep(
        partitioned_df.selectExpr("*", "spark_partition_id() AS _range")
    )
    offset_expr = f"sum(_total) OVER (PARTITION BY {group_col} ORDER BY _range) - _total AS _earlier"
    offsets_df = summarize(
        partitioned_df, [group_col, "_range"], _total=f"sum({weight})"
    ).selectExpr("*", offset_expr)
    local_sum_expr = f"sum({weight}) OVER (PARTITION BY {group_col}, _range ORDER BY {value_col}) - {weight}"
    return partitioned_df.join(offsets_df, [group_col, "_range"]).selectExpr(
        *df.columns, f"_earlier + {local_sum_expr} AS {output_col}"
    )
