"""Jobs that build business reports from the snapshot tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tellerlake.functions.rules import (
    ALLOWED_CRITERIA,
    LABEL_RULES,
    Criteria,
    LabelRule,
)
from tellerlake.layers.gold import current_snapshots
from tellerlake.plans.inputs import load_star
from tellerlake.reports import (
    customers,
    dashboard,
    history,
    portfolio,
    slices,
    transactions,
)
from tellerlake.reports.views import view
from tellerlake.schema.fields import ACCOUNT, CARD, LOAN
from tellerlake.schema.star import DIM_BRANCH
from tellerlake.sources.inputs import Inputs
from tellerlake.sources.scratch import stash
from tellerlake.sources.warehouse import Warehouse

DEFAULT_CUSTOMER_SLICE = slices.CustomerSlice(
    segments=("Retail", "Affluent"),
    ratings=("High", "Medium"),
    regions=("North", "East", "Central"),
)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bank-wide KPIs for customers, deposits, transactions and loans.

    Facts with no matching customer are excluded; `find_orphan_facts` lists them.
    """
    return view("kpi_summary", load_star(spark, data_dir))


def segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer count, income, scores and balances by segment and tier."""
    return view("segment_stats", load_star(spark, data_dir))


def loan_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the loan portfolio by type, purpose and status."""
    return view("loan_portfolio", load_star(spark, data_dir))


def monthly_txn_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly transaction volume by type and channel."""
    return view("monthly_txn_trends", load_star(spark, data_dir))


def regional_perf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize account holders, deposits and loans by branch."""
    star = load_star(spark, data_dir)
    # Materialize the dimension so that Spark knows its size and can broadcast it.
    return view("regional_perf", star.replacing(DIM_BRANCH, stash(star.branches)))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customers by risk rating, segment and compliance statuses."""
    return view("risk_distribution", load_star(spark, data_dir))


def risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for the high-risk share, average scores and politically exposed customers."""
    return dashboard.risk_kpis(load_star(spark, data_dir))


def risk_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by risk rating."""
    return dashboard.risk_rating_counts(load_star(spark, data_dir))


def credit_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by credit score in 50-point bins."""
    return dashboard.credit_score_histogram(load_star(spark, data_dir))


def loans_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan count, outstanding balance and missed payments by status."""
    return dashboard.loans_by_status(load_star(spark, data_dir))


def fraud_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize flagged transactions by fraud reason."""
    return dashboard.fraud_by_reason(load_star(spark, data_dir))


def top_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 high-risk customers by loan exposure."""
    return dashboard.top_risk_exposure(load_star(spark, data_dir))


def aum_by_region_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets under management overall, by region and by branch."""
    return portfolio.aum_by_region_branch(load_star(spark, data_dir))


def npl_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-performing loan ratio overall, by loan type and by branch."""
    return portfolio.npl_ratio(load_star(spark, data_dir))


def loan_book_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of the loan book by loan type."""
    return portfolio.loan_book_by_type(load_star(spark, data_dir))


def rate_vs_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin loans by interest rate and amount."""
    return portfolio.rate_vs_amount(load_star(spark, data_dir))


def card_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize credit limits, balances and over-limit cards by card type and status."""
    cards_df = current_snapshots(Inputs(spark, data_dir).snapshots(CARD), CARD)
    return portfolio.card_utilization(cards_df)


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count, amount and share by channel."""
    return transactions.channel_mix(load_star(spark, data_dir))


def failed_txn_trend(
    spark: SparkSession, data_dir: str, failed_statuses: Sequence[str] = ("Failed",)
) -> DataFrame:
    """Return the monthly count and rate of failed transactions."""
    return transactions.failed_txn_trend(load_star(spark, data_dir), failed_statuses)


def txn_trends_by_segment_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly transaction volume by channel, customer segment and region."""
    return transactions.txn_trends_by_segment_region(load_star(spark, data_dir))


def income_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by annual income in bins of 10,000."""
    return customers.income_histogram(load_star(spark, data_dir))


def customer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return separate customer breakdowns by segment, employment status and KYC status."""
    return customers.customer_mix(load_star(spark, data_dir))


def credit_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customers by credit tier and risk rating."""
    return customers.credit_risk_matrix(load_star(spark, data_dir))


def customer_rule_labels(
    spark: SparkSession, data_dir: str, rules: Sequence[LabelRule] = LABEL_RULES
) -> DataFrame:
    """Label each customer by the first rule that matches their credit score and risk rating."""
    return customers.label_customers(load_star(spark, data_dir), rules)


def customer_criteria_flags(
    spark: SparkSession, data_dir: str, allowed: Sequence[Criteria] = ALLOWED_CRITERIA
) -> DataFrame:
    """Flag customers whose income tier, credit tier and KYC status match the allowed criteria."""
    return customers.flag_criteria(load_star(spark, data_dir), allowed)


def sliced_kpis(
    spark: SparkSession,
    data_dir: str,
    chosen: slices.CustomerSlice = DEFAULT_CUSTOMER_SLICE,
) -> DataFrame:
    """Return KPIs for customers in the selected segments, ratings and regions.

    Use `slice_star` to apply the same filters to any other report.
    """
    return slices.sliced_kpis(load_star(spark, data_dir), chosen)


def customer_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one profile row per customer, covering all products and channels."""
    read_snapshots = Inputs(spark, data_dir).snapshots
    profiles_df = customers.customer_overview(
        load_star(spark, data_dir), read_snapshots
    )
    return Warehouse.at(spark, output_dir).save("customer_overview", profiles_df)


def month_end_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end assets under management by product type.

    Extracts arrive irregularly, so each account's last known balance is forward-filled.
    """
    return history.month_end_aum(Inputs(spark, data_dir).snapshots(ACCOUNT))


def loan_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loan status transitions between consecutive extracts.

    A rising roll rate from 'Active' to 'Delinquent' is an early sign of portfolio deterioration.
    """
    return history.loan_status_transitions(Inputs(spark, data_dir).snapshots(LOAN))


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write distinct-customer sketches by month and channel, and estimate all rollups from them.

    Distinct counts are not additive, but sketches can be merged, so rollups never rescan the facts.
    """
    sketches_df = transactions.activity_sketches(load_star(spark, data_dir))
    saved_sketches_df = Warehouse.at(spark, output_dir).save(
        "activity_sketches", sketches_df
    )
    return transactions.active_customers(saved_sketches_df)


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of amounts by transaction type and channel."""
    return transactions.amount_percentiles(load_star(spark, data_dir))
