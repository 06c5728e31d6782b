"""Customer reports: attribute distributions, tiers, labels and cross-product profiles."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tellerlake.functions.bands import CREDIT_TIERS, INCOME_TIERS, Tiers
from tellerlake.functions.rules import (
    Criteria,
    LabelRule,
    first_matching_label,
    is_allowed,
)
from tellerlake.layers.gold import current_snapshots
from tellerlake.operators.aggregates import histogram, summarize, with_shares
from tellerlake.reports.portfolio import AT_RISK
from tellerlake.schema.fields import ACCOUNT, BENEFICIARY, CARD, Entity
from tellerlake.schema.star import Star

MIX_ATTRIBUTES = ("customer_segment", "employment_status", "kyc_status")
RISK_RATINGS = ("Low", "Medium", "High")


def income_histogram(star: Star, width: int = 10_000) -> DataFrame:
    """Count customers per annual income bucket."""
    return histogram(star.customers, "annual_income", width)


def customer_mix(star: Star, attributes: Sequence[str] = MIX_ATTRIBUTES) -> DataFrame:
    """Compute the count and share of customers for each attribute value in a single pass."""
    unpivoted = star.customers.unpivot(
        [], list(attributes), "attribute", "attribute_value"
    )
    counts = summarize(
        unpivoted, ["attribute", "attribute_value"], customers="count(*)"
    )
    total = counts.selectExpr(f"sum(customers) div {len(attributes)} AS customers")
    return with_shares(counts, total, share="customers")


def credit_risk_matrix(star: Star, tiers: Tiers = CREDIT_TIERS) -> DataFrame:
    """Count customers by credit tier and risk rating. Null or invalid ratings count as `other`."""
    rating_aggs = {
        rating.lower(): f"count_if(risk_rating = '{rating}')" for rating in RISK_RATINGS
    }
    other_expr = " - ".join(["count(*)", *rating_aggs.values()])
    tier = tiers.of("credit_score").alias("credit_tier")
    return summarize(star.customers, [tier], **rating_aggs, other=other_expr)


def label_customers(
    star: Star, rules: Sequence[LabelRule], otherwise: str = "Unrated"
) -> DataFrame:
    """Assign each customer the label of the first matching rule."""
    label_expr = f"{first_matching_label(rules, otherwise)} AS label"
    return star.customers.selectExpr(
        "customer_id", "credit_score", "risk_rating", label_expr
    )


def flag_criteria(
    star: Star,
    allowed: Sequence[Criteria],
    income_tiers: Tiers = INCOME_TIERS,
    credit_tiers: Tiers = CREDIT_TIERS,
) -> DataFrame:
    """Flag whether each customer's tiers and KYC status match an allowed combination."""
    tiered = star.customers.select(
        "customer_id",
        income_tiers.of("annual_income").alias("income_tier"),
        credit_tiers.of("credit_score").alias("credit_tier"),
        "kyc_status",
    )
    return tiered.selectExpr("*", f"{is_allowed(allowed)} AS meets_criteria")


def customer_overview(
    star: Star, read_snapshots: Callable[[Entity], DataFrame]
) -> DataFrame:
    """Build one profile row per customer across accounts, loans, cards, transactions and channels.

    `read_snapshots` supplies data not in gold: cards and the beneficiaries of current accounts.
    """
    accounts, cards = (
        current_snapshots(read_snapshots(entity), entity) for entity in (ACCOUNT, CARD)
    )
    summaries = [
        summarize(
            star.accounts,
            ["customer_id"],
            accounts="count(*)",
            deposits="sum(current_balance)",
        ),
        _beneficiary_counts(accounts, read_snapshots(BENEFICIARY)),
        summarize(
            star.loans,
            ["customer_id"],
            loans="count(*)",
            loan_outstanding="sum(outstanding_balance)",
            at_risk_loans=f"count_if({AT_RISK})",
        ),
        summarize(
            cards,
            ["customer_id"],
            cards="count(*)",
            card_balance="sum(card_current_balance)",
        ),
        _summarize_activity(star.transactions),
    ]
    profiles = star.customers.select(
        "customer_id", "full_name", "customer_segment", "risk_rating"
    )
    for summary in summaries:
        profiles = profiles.join(summary, "customer_id", "left")
    count_columns = [name for name, type_ in profiles.dtypes if type_ == "bigint"]
    return profiles.fillna(0, count_columns)


def _beneficiary_counts(accounts: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    account_holders = accounts.selectExpr(
        "record_id AS account_record_id", "customer_id"
    )
    account_beneficiaries = beneficiaries.select("account_record_id", "beneficiary_id")
    return summarize(
        account_beneficiaries.join(account_holders, "account_record_id"),
        ["customer_id"],
        beneficiaries="count(DISTINCT beneficiary_id)",
    )


def _summarize_activity(transactions: DataFrame) -> DataFrame:
    by_channel = summarize(
        transactions,
        ["customer_id", "channel"],
        uses="count(*)",
        volume="sum(amount)",
        flagged="count_if(fraud_is_flagged)",
        latest="max(transaction_date)",
    )
    return summarize(
        by_channel,
        ["customer_id"],
        transactions="sum(uses)",
        transaction_volume="sum(volume)",
        flagged_transactions="sum(flagged)",
        last_transaction_date="max(latest)",
        main_channel="min_by(channel, struct(-uses, channel)) FILTER (WHERE channel IS NOT NULL)",
    )
