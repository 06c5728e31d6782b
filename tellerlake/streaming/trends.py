"""The monthly transaction trend, updated incrementally from streamed transactions and corrections.

A ledger stores each transaction's latest version along with the values it replaced. The trend
adds the new values and retracts the replaced ones, so old rows are never re-aggregated.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tellerlake.layers.gold import build_gold_rows
from tellerlake.layers.refresh import compute_backlog
from tellerlake.operators.aggregates import summarize, union_all
from tellerlake.operators.merge import filter_newer_rows
from tellerlake.reports.transactions import TXN_MONTH
from tellerlake.schema.declaration import (
    ColumnSpec,
    TableSpec,
    make_column_specs,
    struct_type,
)
from tellerlake.schema.fields import DATE, BOOLEAN, INTEGER, DOUBLE, TEXT
from tellerlake.schema.star import FACT_TRANSACTIONS, VERSION_TYPE
from tellerlake.sources.warehouse import Warehouse
from tellerlake.streaming.queries import GOLD_LAG, start

# Amounts are summed separately per `magnitude`, every sixth power of ten. Scaled by that power, a
# double of any size is an exact decimal, so retracting it leaves no rounding error.
_MAGNITUDE = "coalesce(int(6 * floor(log10(abs(amount)) / 6)), 0)"
_SCALED_AMOUNT = """CAST(concat(
    split_part(string(amount), 'E', 1),
    'E',
    coalesce(try_cast(split_part(string(amount), 'E', 2) AS int), 0) - magnitude
) AS decimal(38,18))"""
_GROUP_COLUMNS = {"txn_month": DATE, "transaction_type": TEXT, "channel": TEXT}
_AGGREGATE_COLUMNS = {
    "txn_count": INTEGER,
    "amount_count": INTEGER,
    "amount_sum": "decimal(38,18)",
    "international_count": INTEGER,
    "fraud_flagged_count": INTEGER,
}
_TRACKED_COLUMNS = {
    "transaction_date": DATE,
    "transaction_type": TEXT,
    "channel": TEXT,
    "amount": DOUBLE,
    "is_international": BOOLEAN,
    "fraud_is_flagged": BOOLEAN,
}
_VERSIONS = FACT_TRANSACTIONS.narrowed("txn_trend_ledger", list(_TRACKED_COLUMNS))
_REPLACED = ColumnSpec(
    "replaced", struct_type({**_TRACKED_COLUMNS, "version": VERSION_TYPE})
)

LEDGER = replace(_VERSIONS.spec, columns=(*_VERSIONS.spec.columns, _REPLACED))
TREND = TableSpec(
    "txn_trend",
    make_column_specs({**_GROUP_COLUMNS, "magnitude": "int", **_AGGREGATE_COLUMNS}),
)


def maintain_trend(
    warehouse: Warehouse, transactions: DataFrame, lag: str | None = GOLD_LAG
) -> StreamingQuery:
    """Update the stored trend after each batch of a stream of silver transactions."""

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        update_trend(warehouse, batch_df)

    return start(warehouse, TREND.name, transactions, apply_batch, lag)


def update_trend(warehouse: Warehouse, transactions: DataFrame) -> None:
    """Upsert newer transaction versions into the ledger, then apply its backlog to the trend.

    Rows already seen are not newer, so neither a replay nor a lost checkpoint double-counts them.
    """
    ledger = warehouse.table(LEDGER)
    trend = warehouse.table(TREND)
    ledger.append(
        filter_newer_rows(
            ledger, build_gold_rows(_VERSIONS, transactions), list(_TRACKED_COLUMNS)
        )
    )

    backlog = compute_backlog(ledger.batches(), trend)
    if not backlog.batches:
        return
    if backlog.full:
        input_dfs = [_trend_deltas(ledger.read(), "+")]
    else:
        changes = ledger.read_batches(backlog.batches)
        retractions = changes.filter("replaced IS NOT NULL").select("replaced.*")
        input_dfs = [
            trend.read(),
            _trend_deltas(changes, "+"),
            _trend_deltas(retractions, "-"),
        ]
    sum_exprs = {name: f"sum({name})" for name in _AGGREGATE_COLUMNS}
    totals = summarize(
        union_all(input_dfs), [*_GROUP_COLUMNS, "magnitude"], **sum_exprs
    )
    trend.replace(totals.filter("txn_count > 0"), backlog.batches[-1])


def read_trend(warehouse: Warehouse) -> DataFrame:
    """Read the stored trend with the columns of the `monthly_txn_trends` view."""
    subtotal_expr = (
        f"double(format_number(amount_sum, '0.{'#' * 18}') || 'E' || magnitude)"
    )
    sorted_subtotals_expr = f"sort_array(collect_list({subtotal_expr}))"
    total_expr = f"if(sum(amount_count) > 0, aggregate({sorted_subtotals_expr}, 0D, (a, b) -> a + b), NULL)"
    return summarize(
        warehouse.table(TREND).read(),
        list(_GROUP_COLUMNS),
        txn_count="sum(txn_count)",
        total_amount=total_expr,
        avg_amount=f"try_divide({total_expr}, sum(amount_count))",
        international_count="sum(international_count)",
        fraud_flagged_count="sum(fraud_flagged_count)",
    )


def _trend_deltas(transactions: DataFrame, sign: str) -> DataFrame:
    return transactions.selectExpr("*", f"{_MAGNITUDE} AS magnitude").selectExpr(
        TXN_MONTH,
        "transaction_type",
        "channel",
        "magnitude",
        f"{sign}1 AS txn_count",
        f"{sign}int(amount IS NOT NULL) AS amount_count",
        f"{sign}{_SCALED_AMOUNT} AS amount_sum",
        f"{sign}int(is_international IS TRUE) AS international_count",
        f"{sign}int(fraud_is_flagged IS TRUE) AS fraud_flagged_count",
    )
