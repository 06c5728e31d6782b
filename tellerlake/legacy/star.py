"""The legacy star schema, with each fact row weighted by its duplicate count, `repeats`."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from tellerlake.legacy.wide import FILE_TIME, one_per_file_time
from tellerlake.operators.ranking import latest_per_key
from tellerlake.operators.unnest import (
    explode_customers,
    explode_entity,
    typed_column_exprs,
)
from tellerlake.schema.fields import ACCOUNT, CUSTOMER, ENTITIES, LOAN, TRANSACTION
from tellerlake.schema.star import DIM_CUSTOMER, FACTS, GoldTable, Star
from tellerlake.sources.scratch import Workspace

# The factor by which each array multiplies a customer's wide rows; an empty array counts as one.
_FANOUT_FACTORS = (
    """greatest(1, aggregate(customer.accounts, 0L,
           (pairs, held) -> pairs + greatest(1, size(held.beneficiaries)))) AS account_pairs""",
    "greatest(1L, size(customer.transactions)) AS transactions",
    "greatest(1L, size(customer.loans)) AS loans",
    "greatest(1L, size(customer.credit_cards)) AS cards",
)
_REPEATS = {
    ACCOUNT: "greatest(1, size(account.beneficiaries)) * transactions * loans * cards",
    TRANSACTION: "account_pairs * loans * cards",
    LOAN: "account_pairs * transactions * cards",
}

_IDS = ("primary_branch_id", *(entity.id for entity in ENTITIES))
_REPEATS_PER_CHUNK = 100


def build_legacy_star(
    documents: DataFrame, columns: Collection[str], scratch: Workspace | None = None
) -> Star:
    """Build the legacy star schema from bronze documents.

    Customers keep their latest record, while branches and products keep every distinct version.
    Facts have one row per array element per extract, with `document_id` and `repeats`.

    Args:
        columns: the silver columns to read, in addition to the ids.
        scratch: a workspace for staging the parsed documents, useful if they are read repeatedly.
    """
    records = parse_legacy_records(one_per_file_time(documents), columns)
    return build_star_from_records(
        scratch.keep(records) if scratch else records, columns
    )


def parse_legacy_records(documents: DataFrame, columns: Collection[str]) -> DataFrame:
    """Parse customer records with the fields that `build_star_from_records` needs for `columns`."""
    return explode_customers(documents, {*columns, *_IDS}).select(
        "document_id", FILE_TIME, "_stg_file_name", CUSTOMER.position, CUSTOMER.name
    )


def build_star_from_records(records: DataFrame, columns: Collection[str]) -> Star:
    """Build the same tables as `build_legacy_star` from `parse_legacy_records` output.

    The source documents must already be deduplicated by file timestamp.
    """
    records, required_columns = records.selectExpr("*", *_FANOUT_FACTORS), {
        *columns,
        *_IDS,
    }

    def build_table(table: GoldTable) -> DataFrame:
        entity = table.source
        entity_df = (
            explode_entity(records, entity, entity.inherits)
            .selectExpr(
                "*", *typed_column_exprs(entity, entity.select(required_columns))
            )
            .filter(f"{table.columns[table.key]} IS NOT NULL")
        )
        select_exprs = [
            f"{source} AS {alias}"
            for alias, source in table.columns.items()
            if source in required_columns
        ]
        if table in FACTS:
            return entity_df.selectExpr(
                *select_exprs, "document_id", f"{_REPEATS[entity]} AS repeats"
            )
        if table is DIM_CUSTOMER:
            latest_df = latest_per_key(
                entity_df, [table.key], [FILE_TIME, CUSTOMER.position]
            )
            return latest_df.selectExpr(*select_exprs)
        return entity_df.selectExpr(*select_exprs).distinct()

    return Star(build_table)


def expand_weighted_rows(fact_df: DataFrame) -> DataFrame:
    """Explode each row into `repeats` copies, chunking large weights to spread them over tasks."""
    chunks_expr = f"explode(sequence(0L, repeats - 1, {_REPEATS_PER_CHUNK})) AS done"
    copies_expr = (
        f"explode(sequence(1L, least(repeats - done, {_REPEATS_PER_CHUNK}))) AS copy"
    )
    return (
        fact_df.selectExpr("*", chunks_expr)
        .repartition(fact_df.columns[0], "document_id", "done")
        .selectExpr("*", copies_expr)
        .drop("document_id", "repeats", "done", "copy")
    )
