"""Loan exposure of high-risk customers, maintained from two streams that may arrive in any order.

Each batch upserts the latest customers and loans, then recomputes exposure only for the affected
customers: those with a new profile, or with a loan that was added, updated or reassigned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tellerlake.layers.gold import build_gold_rows
from tellerlake.operators.aggregates import summarize, union_all, union_labeled
from tellerlake.operators.joins import prefilter_by_keys
from tellerlake.operators.merge import filter_newer_rows
from tellerlake.reports.dashboard import HIGH_RISK
from tellerlake.reports.portfolio import AT_RISK
from tellerlake.schema.declaration import TableSpec, make_column_specs
from tellerlake.schema.fields import INTEGER, DOUBLE, TEXT
from tellerlake.schema.star import DIM_CUSTOMER, FACT_LOANS, GoldTable
from tellerlake.session import run_concurrently
from tellerlake.sources.scratch import staged
from tellerlake.sources.table import Table
from tellerlake.sources.warehouse import Warehouse
from tellerlake.streaming.queries import GOLD_LAG, start

# A row with null `loans` is a tombstone for a customer who no longer qualifies.
EXPOSURE = TableSpec(
    "risk_exposure",
    make_column_specs(
        {
            "customer_id": TEXT,
            "name": TEXT,
            "loans": INTEGER,
            "at_risk_loans": INTEGER,
            "outstanding": DOUBLE,
            "missed": INTEGER,
        }
    ),
    replace_by="customer_id",
)
CUSTOMERS = DIM_CUSTOMER.narrowed(
    "risk_exposure_customers", ["full_name", "risk_rating"]
)
LOANS = FACT_LOANS.narrowed(
    "risk_exposure_loans",
    ["customer_id", "loan_status", "outstanding_balance", "missed_payments"],
)


def maintain_exposure(
    warehouse: Warehouse,
    customers: DataFrame,
    loans: DataFrame,
    lag: str | None = GOLD_LAG,
) -> StreamingQuery:
    """Update the stored exposures after each batch of the customer and loan snapshot streams."""

    def select_source_columns(table: GoldTable, df: DataFrame) -> DataFrame:
        return df.select("index_record_ts", "record_id", *table.columns.values())

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        source_dfs = (
            batch_df.filter(f"stream = '{name}'") for name in ("customers", "loans")
        )
        update_exposure(warehouse, *source_dfs)

    streams = {
        "customers": select_source_columns(CUSTOMERS, customers),
        "loans": select_source_columns(LOANS, loans),
    }
    return start(
        warehouse, EXPOSURE.name, union_labeled("stream", streams), apply_batch, lag
    )


def update_exposure(
    warehouse: Warehouse, customers: DataFrame, loans: DataFrame
) -> None:
    """Apply one micro-batch.

    Exposures are written first, computed as if the customers and loans were already upserted. A
    replay after a failure therefore rewrites some of the same rows, then completes the rest.
    """
    exposure_table = warehouse.table(EXPOSURE)
    customer_table = warehouse.table(CUSTOMERS.spec)
    loan_table = warehouse.table(LOANS.spec)
    with (
        staged(
            filter_newer_rows(customer_table, build_gold_rows(CUSTOMERS, customers))
        ) as new_customers,
        staged(
            filter_newer_rows(
                loan_table, build_gold_rows(LOANS, loans), ["customer_id"]
            )
        ) as new_loans,
    ):
        owner_ids_expr = (
            "explode(array(customer_id, replaced.customer_id)) AS customer_id"
        )
        affected_ids = union_all(
            [new_customers.select("customer_id"), new_loans.selectExpr(owner_ids_expr)]
        )
        affected_ids = affected_ids.dropna().distinct()
        exposures = _compute_exposures(
            _preview_upsert(customer_table, new_customers, affected_ids),
            _preview_upsert(loan_table, new_loans, affected_ids),
        )
        exposure_table.append(_with_deletions(exposure_table, exposures, affected_ids))
        run_concurrently(
            warehouse.spark,
            [
                lambda: customer_table.append(new_customers),
                lambda: loan_table.append(new_loans),
            ],
        )


def read_exposure(warehouse: Warehouse) -> DataFrame:
    """Read the exposures of high-risk customers who have loans."""
    return warehouse.table(EXPOSURE).read().filter("loans IS NOT NULL")


def _preview_upsert(
    table: Table, changes: DataFrame, affected_ids: DataFrame
) -> DataFrame:
    """Preview the table after upserting `changes`, covering at least the affected customers."""
    if not table.exists():
        return changes
    unchanged_df = prefilter_by_keys(table.read(), affected_ids).join(
        changes, table.spec.replace_by, "left_anti"
    )
    return union_all([unchanged_df, changes])


def _compute_exposures(customers: DataFrame, loans: DataFrame) -> DataFrame:
    loan_totals = summarize(
        loans,
        ["customer_id"],
        loans="count(*)",
        at_risk_loans=f"count_if({AT_RISK})",
        outstanding="sum(outstanding_balance)",
        missed="sum(missed_payments)",
    )
    high_risk_customers = customers.filter(HIGH_RISK).selectExpr(
        "customer_id", "full_name AS name"
    )
    return high_risk_customers.join(loan_totals, "customer_id")


def _with_deletions(
    exposure_table: Table, exposures: DataFrame, affected_ids: DataFrame
) -> DataFrame:
    """Return `exposures` plus a tombstone for each affected customer who no longer qualifies."""
    if not exposure_table.exists():
        return exposures
    previous_df = prefilter_by_keys(exposure_table.read(), affected_ids).selectExpr(
        "customer_id", "loans AS loans_before"
    )
    return (
        affected_ids.join(exposures, "customer_id", "left")
        .join(previous_df, "customer_id", "left")
        .filter("loans IS NOT NULL OR loans_before IS NOT NULL")
    )
