"""Run reports by name against an existing warehouse, without ingesting or refreshing data."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from tellerlake.layers.silver import read_stored_snapshots
from tellerlake.quality.keys import find_duplicate_keys
from tellerlake.quality.reconciliation import find_stated_total_mismatches
from tellerlake.reports import dashboard, history
from tellerlake.reports.customers import customer_overview
from tellerlake.schema.fields import ACCOUNT, CUSTOMER, ENTITIES, LOAN
from tellerlake.session import run_concurrently
from tellerlake.sources.warehouse import Warehouse

# Risk dashboard reports. Each takes the gold star schema and returns rows sorted for display.
DASHBOARD_REPORTS = {
    "risk_kpis": dashboard.risk_kpis,
    "risk_rating_counts": dashboard.risk_rating_counts,
    "credit_score_histogram": dashboard.credit_score_histogram,
    "loans_by_status": dashboard.loans_by_status,
    "fraud_by_reason": dashboard.fraud_by_reason,
    "top_risk_exposure": dashboard.top_risk_exposure,
}

# Reports over the full extract history. Each takes silver tables keyed by entity and the gold star.
HISTORY_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "duplicate_keys": lambda silver, star: find_duplicate_keys(silver),
    "customer_risk_history": lambda silver, star: history.risk_history(
        silver[CUSTOMER]
    ),
    "month_end_aum": lambda silver, star: history.month_end_aum(silver[ACCOUNT]),
    "loan_status_transitions": lambda silver, star: history.loan_status_transitions(
        silver[LOAN]
    ),
    "summary_reconciliation": lambda silver, star: find_stated_total_mismatches(silver),
    "customer_overview": lambda silver, star: customer_overview(star, silver.get),
}


def run_reports(warehouse: Warehouse, names: Iterable[str]) -> dict[str, DataFrame]:
    """Run the named `DASHBOARD_REPORTS` and `HISTORY_REPORTS` against the current tables."""
    names, star = list(names), warehouse.star()
    required_entities = ENTITIES if HISTORY_REPORTS.keys() & names else ()
    silver = {
        entity: read_stored_snapshots(warehouse, entity) for entity in required_entities
    }
    return {
        name: (
            DASHBOARD_REPORTS[name](star)
            if name in DASHBOARD_REPORTS
            else HISTORY_REPORTS[name](silver, star)
        )
        for name in names
    }


def store_reports(warehouse: Warehouse, names: Iterable[str]) -> dict[str, DataFrame]:
    """Like `run_reports`, but save each report to a table of the same name and read it back."""
    reports = run_reports(warehouse, names)
    save_tasks = [partial(warehouse.save, *report) for report in reports.items()]
    return dict(
        zip(reports, run_concurrently(warehouse.spark, save_tasks), strict=True)
    )
