"""Skew-aware join of per-group aggregates back to their rows, when one group may hold most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.operators.joins import (
    MAX_HOT_KEYS,
    MAX_SALTS,
    ROWS_PER_SALT,
    fits_broadcast,
)


def join_skewed_groups(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to materialized `groups`, which has one row per `key` and its size in `members`.

    Broadcasts `groups` if it is small enough. Otherwise hot keys are salted: their rows are spread
    across tasks by a hash of `salt_cols`, and the matching group row is replicated for each salt.
    """
    if fits_broadcast(groups):
        return rows.join(F.broadcast(groups), key, how)
    hot_keys = F.broadcast(
        groups.filter(f"members > {ROWS_PER_SALT}")
        .orderBy(F.desc("members"), key)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            key, f"least(ceil(members / {ROWS_PER_SALT}), {MAX_SALTS}) AS salts"
        )
    )
    num_salts = F.coalesce("salts", F.lit(1))
    salted_rows = rows.join(hot_keys, key, "left").withColumn(
        "salts", F.pmod(F.xxhash64(*salt_cols), num_salts)
    )
    replicated_groups = groups.join(hot_keys, key, "left").withColumn(
        "salts", F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    )
    return salted_rows.join(replicated_groups, [key, "salts"], how).drop("salts")
