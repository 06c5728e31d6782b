"""Control totals for stored tables, and audits of the changes made by loads and merges.

A DataFrame read from a stored table is a point-in-time snapshot, so it can be read before a load
and compared with the new state afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tellerlake.operators.aggregates import combine_summaries, summarize, union_labeled
from tellerlake.schema.fields import (
    ACCOUNT,
    BENEFICIARY,
    CARD,
    CUSTOMER,
    LOAN,
    TRANSACTION,
)
from tellerlake.schema.star import GOLD_TABLES, GoldTable
from tellerlake.schema.tables import BRONZE, silver_spec
from tellerlake.sources.warehouse import Warehouse

GoldDataFrames = Mapping[GoldTable, DataFrame]

_SILVER_MEASURES = {
    CUSTOMER: "credit_score",
    ACCOUNT: "current_balance",
    TRANSACTION: "transaction_amount",
    LOAN: "loan_outstanding_balance",
    CARD: "card_credit_limit",
    BENEFICIARY: "beneficiary_percentage",
}
_GOLD_KEY = ["table_name", "business_id"]


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and the sum of a key measure for each bronze, silver and gold table."""
    measures = [
        (BRONZE, "record_count"),
        *(
            (silver_spec(entity), measure)
            for entity, measure in _SILVER_MEASURES.items()
        ),
        *((table.spec, table.measure or "NULL") for table in GOLD_TABLES),
    ]
    totals = {
        spec.name: summarize(
            warehouse.table(spec).read(),
            row_count="count(*)",
            control_total=f"sum(double({measure}))",
        )
        for spec, measure in measures
    }
    return union_labeled("table_name", totals)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its `table_name` and `row_count`."""
    counts = {name: summarize(df, row_count="count(*)") for name, df in tables.items()}
    return union_labeled("table_name", counts)


def compare_row_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two `row_counts` results, returning both counts and the delta for each table."""
    count_dfs = [
        before_df.withColumnRenamed("row_count", "rows_before"),
        after_df.withColumnRenamed("row_count", "rows_after"),
    ]
    return combine_summaries(count_dfs, ["table_name"]).selectExpr(
        "*", "rows_after - rows_before AS delta"
    )


def count_id_changes(
    before_dfs: GoldDataFrames, after_dfs: GoldDataFrames
) -> DataFrame:
    """Count dropped and added IDs per gold table, omitting tables that are empty in both states."""
    ids_df = union_labeled(
        "state",
        {"before": _union_versions(before_dfs), "after": _union_versions(after_dfs)},
    )
    id_changes_df = summarize(
        ids_df, _GOLD_KEY, change="sum(if(state = 'after', 1, -1))"
    )
    return summarize(
        id_changes_df,
        ["table_name"],
        ids_dropped="count_if(change < 0)",
        ids_added="count_if(change > 0)",
    )


def classify_merge_actions(table: GoldTable, comparison_df: DataFrame) -> DataFrame:
    """Classify each ID as 'insert', 'update' or 'stale' using the merge's version comparison."""
    action_expr = """CASE WHEN replaced IS NULL THEN 'insert'
                     WHEN version > replaced.version THEN 'update' ELSE 'stale' END"""
    return comparison_df.selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.key} AS business_id",
        f"{action_expr} AS action",
        "greatest(version, replaced.version).record_id AS record_id",
        "greatest(version, replaced.version).index_record_ts AS index_record_ts",
        "replaced.version.record_id AS previous_record_id",
    )


def _union_versions(gold_dfs: GoldDataFrames) -> DataFrame:
    version_dfs = {
        table.name: df.selectExpr(f"{table.key} AS business_id", "version")
        for table, df in gold_dfs.items()
    }
    return union_labeled("table_name", version_dfs)
