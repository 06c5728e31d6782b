"""The wide silver table, for consumers that still read it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tellerlake.layers.silver import keep_latest
from tellerlake.operators.unnest import explode_customers, typed_column_exprs
from tellerlake.schema.declaration import TableSpec, make_column_specs
from tellerlake.schema.fields import (
    ACCOUNT,
    BENEFICIARY,
    CARD,
    COLUMN_TYPES,
    CUSTOMER,
    ENTITIES,
    LOAN,
    TEXT,
    TIMESTAMP,
    TRANSACTION,
    Entity,
)

FILE_TIME = "index_record_ts"
# Tie-breakers for documents with the same file timestamp, followed by id. The greatest is kept.
DOCUMENT_ORDER = ("_stg_file_load_ts", "_stg_file_name")

# A slice's transactions share one copy of their customer. Slices shrink to fit ROWS_PER_SLICE.
TRANSACTIONS_PER_SLICE = 8
ROWS_PER_SLICE = 10_000

_DOCUMENT_COLUMNS = {
    FILE_TIME: TIMESTAMP,
    "json_version": TEXT,
    "_stg_file_name": TEXT,
    "_stg_file_load_ts": TIMESTAMP,
    "_copy_data_ts": TIMESTAMP,
    "bank_name": TEXT,
}

SILVER_WIDE = TableSpec(
    "silver_wide",
    make_column_specs({**_DOCUMENT_COLUMNS, **COLUMN_TYPES}),
    replace_by=FILE_TIME,
    large_groups=True,
)


def one_per_file_time(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by file timestamp, even if they come from different files."""
    return keep_latest(documents, [FILE_TIME], DOCUMENT_ORDER)


def build_wide_rows(documents: DataFrame) -> DataFrame:
    """Cross join each customer's account-beneficiary pairs, transactions, loans and cards.

    An empty array is treated as one null element. Values are cast once, before the fan-out, and
    stay in structs until the final projection. Transactions, the longest array, are sliced and
    repartitioned so that a large customer's rows are generated by many tasks. The task that parses
    a customer buffers one copy of it per slice rather than per transaction.
    """
    df = explode_customers(documents, keep_empty=True).selectExpr(
        f"* EXCEPT ({CUSTOMER.name})",
        f"struct({', '.join(typed_column_exprs(CUSTOMER, CUSTOMER.fields))}) AS {CUSTOMER.name}",
        *map(_typed_array_sql, CUSTOMER.children),
    )
    df = _slice_transactions(df).repartition("document_id", CUSTOMER.position, "_slice")
    for entity in (TRANSACTION, ACCOUNT, LOAN, CARD):
        df = _explode_entity(df, entity)
    df = df.selectExpr("*", "explode_outer(account.beneficiaries) AS beneficiary")
    flattened_df = df.selectExpr(
        *_DOCUMENT_COLUMNS, *(f"{entity.name}.*" for entity in ENTITIES)
    )
    return flattened_df.drop(BENEFICIARY.array)


def _typed_array_sql(entity: Entity) -> str:
    field_exprs = [
        *typed_column_exprs(entity, entity.fields),
        *map(_typed_array_sql, entity.children),
    ]
    array_column = f"{entity.parent.name}.{entity.array}"
    return f"transform({array_column}, {entity.name} -> struct({', '.join(field_exprs)})) AS {entity.array}"


def _slice_transactions(customers: DataFrame) -> DataFrame:
    """Return one row per customer and transaction `_slice`, or one row if there are none."""

    def fanout_sql(array_column: str) -> str:
        return f"greatest(size({array_column}), 1D)"

    txn_array = TRANSACTION.array
    pair_count = f"aggregate({ACCOUNT.array}, 0D, (n, one) -> n + {fanout_sql(f'one.{BENEFICIARY.array}')})"
    rows_per_txn = f"greatest({pair_count}, 1) * {fanout_sql(LOAN.array)} * {fanout_sql(CARD.array)}"
    slice_length = f"int(greatest(least({ROWS_PER_SLICE} / ({rows_per_txn}), {TRANSACTIONS_PER_SLICE}), 1))"
    slice_starts = f"sequence(1, greatest(size({txn_array}), 1), _length)"
    slices = f"transform({slice_starts}, start -> slice({txn_array}, start, _length))"
    return customers.selectExpr("*", f"{slice_length} AS _length").selectExpr(
        f"* EXCEPT ({txn_array}, _length)",
        f"posexplode_outer({slices}) AS (_slice, {txn_array})",
    )


def _explode_entity(df: DataFrame, entity: Entity) -> DataFrame:
    explode_expr = (
        f"posexplode_outer({entity.array}) AS ({entity.position}, {entity.name})"
    )
    return df.selectExpr(f"* EXCEPT ({entity.array})", explode_expr)
