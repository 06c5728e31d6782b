"""Compute the legacy views and dashboard tables from bronze documents.

The two views with fact-to-fact joins use eager aggregation (Yan and Larson, VLDB 1995): each fact
is pre-aggregated by join key, then multiplied by the row counts of the facts it is joined with.
This keeps the cost linear in the input size, whereas the full joins would be cubic.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.measures import count_where, weighted_mean
from tellerlake.legacy.star import build_legacy_star
from tellerlake.operators.aggregates import combine_summaries, summarize, union_labeled
from tellerlake.reports import dashboard
from tellerlake.reports.transactions import TXN_MONTH
from tellerlake.schema.star import DIM_BRANCH, FACTS, Star
from tellerlake.sources.scratch import stash, workspace

_BRANCH_GROUP = ("region", "state", "branch_name", "branch_type")


def fact_repeats(star: Star) -> DataFrame:
    """Return the row count, document count and total per business id in each legacy fact."""
    summaries = {
        fact.name: summarize(
            star.table(fact),
            [F.col(fact.key).alias("business_id")],
            fact_rows="sum(repeats)",
            documents="count(DISTINCT document_id)",
            total=f"sum({fact.measure} * repeats)",
        )
        for fact in FACTS
    }
    return union_labeled("table_name", summaries)


def kpi_summary(documents: DataFrame) -> DataFrame:
    """Compute the KPIs over the join of customers with all three fact tables."""
    columns = [
        "credit_score",
        "current_balance",
        "interest_earned_ytd",
        "transaction_amount",
        "fraud_is_flagged",
        "loan_amount",
        "loan_outstanding_balance",
    ]
    return _run_with_single_parse(documents, columns, _compute_kpis)


def _compute_kpis(star: Star) -> DataFrame:
    metrics = summarize(
        _customers_with_facts(star),
        total_customers="count(*)",
        total_deposit_balance="sum(balance * per_account)",
        avg_account_balance="try_divide(sum(balance * per_account), sum(balances * per_account))",
        total_interest_earned_ytd="sum(interest * per_account)",
        total_transaction_volume="sum(volume * per_transaction)",
        total_loan_amount="sum(lent * per_loan)",
        total_loan_outstanding="sum(outstanding * per_loan)",
        avg_credit_score=weighted_mean("credit_score", "per_loan * loan_rows"),
        flagged_transactions="sum(flagged * per_transaction)",
    )
    distinct_counts = [
        star.table(fact)
        .filter("customer_id IS NOT NULL")
        .selectExpr(f"count(DISTINCT {fact.key}) AS total_{fact.source.plural}")
        for fact in FACTS
    ]
    return combine_summaries([metrics, *distinct_counts]).select(
        "total_customers",
        "total_accounts",
        "total_deposit_balance",
        "avg_account_balance",
        "total_interest_earned_ytd",
        "total_transactions",
        "total_transaction_volume",
        "total_loans",
        "total_loan_amount",
        "total_loan_outstanding",
        "avg_credit_score",
        "flagged_transactions",
    )


def regional_perf(documents: DataFrame) -> DataFrame:
    """Compute branch metrics over every branch dimension row joined to its accounts and loans."""
    columns = [
        "current_balance",
        "interest_earned_ytd",
        "loan_amount",
        "loan_outstanding_balance",
    ]
    return _run_with_single_parse(
        documents, [*columns, *DIM_BRANCH.columns.values()], _compute_branch_metrics
    )


def _compute_branch_metrics(star: Star) -> DataFrame:
    branch_groups = stash(
        summarize(star.branches, ["branch_id", *_BRANCH_GROUP], descriptions="count(*)")
    )
    joined_df = (
        branch_groups.join(_aggregate_accounts(star, "branch_id"), "branch_id", "left")
        .join(_aggregate_loans(star, "branch_id"), "branch_id", "left")
        .selectExpr(
            "*",
            "double(descriptions) * coalesce(loan_rows, 1) AS per_account",
            "double(descriptions) * coalesce(account_rows, 1) AS per_loan",
        )
    )
    metrics = summarize(
        joined_df,
        _BRANCH_GROUP,
        total_deposits="sum(balance * per_account)",
        avg_account_balance="try_divide(sum(balance * per_account), sum(balances * per_account))",
        total_interest_ytd="sum(interest * per_account)",
        total_loan_outstanding="sum(outstanding * per_loan)",
    )
    return combine_summaries(
        [metrics, _count_ids_per_branch_group(star, branch_groups)], _BRANCH_GROUP
    ).selectExpr(
        *_BRANCH_GROUP,
        "coalesce(customer_count, 0) AS customer_count",
        "coalesce(account_count, 0) AS account_count",
        "total_deposits",
        "avg_account_balance",
        "total_interest_ytd",
        "coalesce(loan_count, 0) AS loan_count",
        "total_loan_outstanding",
    )


def loan_portfolio(documents: DataFrame) -> DataFrame:
    """Summarize loans by type, purpose and status, including the legacy duplicates."""
    columns = [
        "loan_type",
        "loan_purpose",
        "loan_status",
        "loan_amount",
        "loan_outstanding_balance",
        "loan_interest_rate",
        "loan_term_months",
        "loan_missed_payments",
        "loan_emi_amount",
        "loan_origination_fee",
    ]
    return summarize(
        build_legacy_star(documents, columns).loans,
        ["loan_type", "loan_purpose", "loan_status"],
        loan_count="count(DISTINCT loan_id)",
        total_loan_amount="sum(loan_amount * repeats)",
        total_outstanding="sum(outstanding_balance * repeats)",
        avg_interest_rate=weighted_mean("interest_rate", "repeats"),
        avg_term_months=weighted_mean("term_months", "repeats"),
        total_missed_payments="sum(missed_payments * repeats)",
        avg_emi_amount=weighted_mean("emi_amount", "repeats"),
        total_origination_fees="sum(origination_fee * repeats)",
    )


def monthly_txn_trends(documents: DataFrame) -> DataFrame:
    """Compute monthly volume with the legacy duplicates, so flag counts can exceed `txn_count`."""
    columns = [
        "transaction_date",
        "transaction_type",
        "transaction_channel",
        "transaction_amount",
        "is_international",
        "fraud_is_flagged",
    ]
    return summarize(
        build_legacy_star(documents, columns).transactions,
        [F.expr(TXN_MONTH), "transaction_type", "channel"],
        txn_count="count(DISTINCT transaction_id)",
        total_amount="sum(amount * repeats)",
        avg_amount=weighted_mean("amount", "repeats"),
        international_count=count_where("is_international", "repeats"),
        fraud_flagged_count=count_where("fraud_is_flagged", "repeats"),
    )


def loans_by_status(documents: DataFrame) -> DataFrame:
    """Build the dashboard's loan status table, counting fact rows rather than distinct loans."""
    columns = ["loan_status", "loan_outstanding_balance", "loan_missed_payments"]
    return dashboard.loans_by_status(
        build_legacy_star(documents, columns), "repeats"
    ).drop("charted")


def fraud_by_reason(documents: DataFrame) -> DataFrame:
    """Build the dashboard's fraud table, counting fact rows rather than distinct transactions."""
    columns = ["transaction_amount", "fraud_is_flagged", "fraud_flag_reason"]
    return dashboard.fraud_by_reason(build_legacy_star(documents, columns), "repeats")


def top_risk_exposure(documents: DataFrame, count: int = 20) -> DataFrame:
    """Return the dashboard's largest exposures, including duplicate loans from all extracts."""
    columns = [
        "full_name",
        "credit_score",
        "aml_risk_score",
        "pep_status",
        "risk_rating",
        "loan_outstanding_balance",
        "loan_missed_payments",
    ]
    build_report = partial(dashboard.top_risk_exposure, count=count, weight="repeats")
    return _run_with_single_parse(documents, columns, build_report)


def _run_with_single_parse(
    documents: DataFrame,
    columns: Collection[str],
    build_report: Callable[[Star], DataFrame],
) -> DataFrame:
    """Run a multi-table report on a single parse, keeping only the materialized result."""
    with workspace(documents.sparkSession) as scratch:
        return stash(build_report(build_legacy_star(documents, columns, scratch)))


def _customers_with_facts(star: Star) -> DataFrame:
    """Join customers to their fact aggregates and add each fact's join fan-out factor (`per_*`)."""
    transaction_totals = summarize(
        star.transactions,
        ["customer_id"],
        transaction_rows="sum(repeats)",
        volume="sum(amount * repeats)",
        flagged=count_where("fraud_is_flagged", "repeats"),
    )
    return (
        star.customers.join(
            _aggregate_accounts(star, "customer_id"), "customer_id", "left"
        )
        .join(transaction_totals, "customer_id", "left")
        .join(_aggregate_loans(star, "customer_id"), "customer_id", "left")
        .fillna(
            {"account_rows": 1, "transaction_rows": 1, "loan_rows": 1, "flagged": 0}
        )
        .selectExpr(
            "*",
            "double(transaction_rows) * loan_rows AS per_account",
            "CAST(account_rows AS decimal(38, 0)) * loan_rows AS per_transaction",
            "double(account_rows) * transaction_rows AS per_loan",
        )
    )


def _count_ids_per_branch_group(star: Star, branch_groups: DataFrame) -> DataFrame:
    """Count the distinct customers, accounts and loans in each branch group.

    A large branch accumulates dozens of misspelled dimension rows, so a direct join would fan out
    its facts. Instead, ids are pre-aggregated by the set of branches they appear in, and only those
    sets are joined. A set nearly always has one branch and is bounded by the bank's branch count.
    """
    ids_by_metric = {
        "customer_count": star.accounts.selectExpr("branch_id", "customer_id AS id"),
        "account_count": star.accounts.selectExpr("branch_id", "account_id AS id"),
        "loan_count": star.loans.selectExpr("branch_id", "loan_id AS id"),
    }
    labeled_ids = union_labeled("figure", ids_by_metric).dropna()
    branches_per_id = summarize(
        labeled_ids, ["figure", "id"], seen_at="array_sort(collect_set(branch_id))"
    )
    branch_set_counts = (
        summarize(branches_per_id, ["figure", "seen_at"], ids="count(*)")
        .selectExpr("*", "explode(seen_at) AS branch_id")
        .join(branch_groups, "branch_id")
        .select("figure", "seen_at", "ids", *_BRANCH_GROUP)
        .distinct()
    )
    count_exprs = {
        metric: f"sum(ids) FILTER (WHERE figure = '{metric}')"
        for metric in ids_by_metric
    }
    return summarize(branch_set_counts, _BRANCH_GROUP, **count_exprs)


def _aggregate_accounts(star: Star, join_key: str) -> DataFrame:
    return summarize(
        star.accounts,
        [join_key],
        account_rows="sum(repeats)",
        balances=count_where("current_balance IS NOT NULL", "repeats"),
        balance="sum(current_balance * repeats)",
        interest="sum(interest_earned_ytd * repeats)",
    )


def _aggregate_loans(star: Star, join_key: str) -> DataFrame:
    return summarize(
        star.loans,
        [join_key],
        loan_rows="sum(repeats)",
        lent="sum(loan_amount * repeats)",
        outstanding="sum(outstanding_balance * repeats)",
    )
