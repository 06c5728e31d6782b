"""Join strategies for very large tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.operators.aggregates import summarize

BROADCAST_BYTES = 32 * 1024 * 1024
# Estimated size of a DataFrame of key columns: string length plus per-row hash table overhead.
_BYTES = "coalesce(sum(octet_length(string(struct(*))) + 32), 0)"

ROWS_PER_SALT = 10_000
MAX_SALTS = 10_000
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000


def fits_broadcast(rows: DataFrame) -> bool:
    """Estimate the size of a DataFrame of a few key columns; return whether it can be broadcast."""
    return rows.selectExpr(_BYTES).first()[0] <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's estimated size allows; otherwise joins shuffle it."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter a large table at scan time using the join keys in `keys_df`.

    This is only an optimization for a subsequent join: unmatched rows may remain.
    """
    return _apply_key_filters(df, keys_df)[0]


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return exactly the rows of a large table that match `keys_df`, using data skipping."""
    filtered_df, is_exact = _apply_key_filters(df, keys_df)
    return (
        filtered_df
        if is_exact
        else filtered_df.join(keys_df, keys_df.columns, "left_semi")
    )


def anti_join(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Drop the rows that match a row of `existing_df` on all of its columns.

    When `rows` is small, as in an incremental load, neither side is shuffled, regardless of the
    size of `existing_df`.
    """
    matched_df, can_broadcast = _apply_key_filters(
        existing_df, rows.select(*existing_df.columns)
    )
    matched_df = matched_df.distinct()
    return rows.join(
        F.broadcast(matched_df) if can_broadcast else matched_df,
        existing_df.columns,
        "left_anti",
    )


def _apply_key_filters(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, bool]:
    """Filter by min/max key ranges to skip files, then semi-join if `keys_df` can be broadcast.

    Return the filtered DataFrame and whether the broadcast semi-join was applied.
    """
    range_exprs = [
        f"struct(string(min({name})), string(max({name})))" for name in keys_df.columns
    ]
    size_bytes, *key_ranges = keys_df.selectExpr(_BYTES, *range_exprs).first()
    for (name, dtype), bounds in zip(keys_df.dtypes, key_ranges, strict=True):
        df = df.filter(
            F.col(name).between(*(F.lit(bound).cast(dtype) for bound in bounds))
        )
    if size_bytes > BROADCAST_BYTES:
        return df, False
    return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi"), True


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, salt_by: str
) -> DataFrame:
    """Join `rows` to a `lookup_df` with one row per key, salting hot keys to reduce skew.

    Spark's adaptive skew handling does not apply when the lookup side was just grouped by the join
    key, which is how dimensions are derived here. Rows with a hot key are therefore salted with a
    hash of `salt_by`, and only those keys' lookup rows are replicated. `how` must be a join type
    that drops unmatched lookup rows: inner, left, left_semi or left_anti.
    """
    keys = list(keys)
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    hot_keys_df = F.broadcast(
        summarize(rows, keys, _rows=f"count({salt_by})")
        .filter(f"_rows > {ROWS_PER_SALT}")
        .orderBy(F.desc("_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            *keys, f"least(ceil(_rows / {ROWS_PER_SALT}), {MAX_SALTS}) AS _salts"
        )
    )
    salt_count_expr = f"if({keys_not_null}, coalesce(_salts, 1), {MAX_SALTS})"
    salted_df = rows.join(hot_keys_df, keys, "left").selectExpr(
        "* EXCEPT (_salts)", f"pmod(xxhash64({salt_by}), {salt_count_expr}) AS _salt"
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0L, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
