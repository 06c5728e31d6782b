"""Deposit, loan and card reports. Amounts are summed as is, regardless of sign or currency."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tellerlake.functions.bands import bucket
from tellerlake.operators.aggregates import roll_up, summarize, with_shares
from tellerlake.schema.star import Star
from tellerlake.sources.scratch import stash

AT_RISK = "loan_status IN ('Defaulted', 'Delinquent')"


def aum_by_region_branch(star: Star) -> DataFrame:
    """Roll up assets under management by branch, region and overall, with shares of the total."""
    branch_totals = summarize(
        star.accounts, ["branch_id"], accounts="count(*)", aum="sum(current_balance)"
    )
    branch_lookup = star.branches.select("branch_id", "region", "branch_name")
    branches = stash(branch_totals.join(branch_lookup, "branch_id", "left"))
    rolled_up = roll_up(
        branches,
        {
            "branch": ["region", "branch_id", "branch_name"],
            "region": ["region"],
            "total": [],
        },
        accounts="coalesce(sum(accounts), 0)",
        aum="sum(aum)",
    )
    return with_shares(rolled_up, branches, share="aum")


def npl_ratio(star: Star) -> DataFrame:
    """Compute the at-risk share of the outstanding balance overall, by loan type and by branch."""
    loan_totals = summarize(
        star.loans,
        ["loan_type", "branch_id"],
        loans="count(*)",
        at_risk_loans=f"count_if({AT_RISK})",
        total_outstanding="sum(outstanding_balance)",
        at_risk_outstanding=f"sum(outstanding_balance) FILTER (WHERE {AT_RISK})",
    )
    metric_columns = [
        "loans",
        "at_risk_loans",
        "total_outstanding",
        "at_risk_outstanding",
    ]
    rolled_up = roll_up(
        loan_totals,
        {"total": [], "loan_type": ["loan_type"], "branch": ["branch_id"]},
        **{name: f"coalesce(sum({name}), 0)" for name in metric_columns},
    )
    return rolled_up.selectExpr(
        "level",
        "coalesce(loan_type, branch_id) AS group_value",
        *metric_columns,
        "try_divide(at_risk_outstanding, total_outstanding) AS npl_ratio",
    )


def loan_book_by_type(star: Star) -> DataFrame:
    """Summarize loan count, borrower count, principal and outstanding balance by loan type."""
    return summarize(
        star.loans,
        ["loan_type"],
        loans="count(*)",
        borrowers="count(DISTINCT customer_id)",
        total_loan_amount="sum(loan_amount)",
        total_outstanding="sum(outstanding_balance)",
    )


def rate_vs_amount(
    star: Star, rate_width: int = 1, amount_width: int = 25_000
) -> DataFrame:
    """Count loans by interest rate and amount bucket so the whole loan book can be charted."""
    valid_loans = star.loans.filter(
        "interest_rate IS NOT NULL AND loan_amount IS NOT NULL"
    )
    bucket_columns = [
        bucket("interest_rate", rate_width).alias("rate_bucket"),
        bucket("loan_amount", amount_width).alias("amount_bucket"),
    ]
    return summarize(valid_loans, bucket_columns, loans="count(*)")


def card_utilization(cards: DataFrame) -> DataFrame:
    """Summarize credit limits and balances by card type and status from current card snapshots.

    `utilization` only includes cards with a non-null balance and a positive limit.
    """
    valid_filter = (
        "FILTER (WHERE card_credit_limit > 0 AND card_current_balance IS NOT NULL)"
    )
    return summarize(
        cards,
        ["card_type", "card_status"],
        cards="count(*)",
        over_limit_cards="count_if(card_current_balance > card_credit_limit)",
        total_limit="sum(card_credit_limit)",
        total_balance="sum(card_current_balance)",
        utilization=f"sum(card_current_balance) {valid_filter} / sum(card_credit_limit) {valid_filter}",
    )
