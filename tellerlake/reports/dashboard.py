"""Reports for the risk dashboard.

Where a report takes a `weight`, it names the fact column holding the number of source rows that
each row represents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.bands import bucket_label
from tellerlake.functions.measures import (
    BILLION,
    MILLION,
    count_where,
    rounded_mean,
    rounded_total,
)
from tellerlake.operators.aggregates import histogram, summarize
from tellerlake.schema.star import Star

HIGH_RISK = "risk_rating = 'High'"


def risk_kpis(star: Star) -> DataFrame:
    """Return one row with high-risk share, average scores and politically exposed person counts."""
    kpis = summarize(
        star.customers,
        total_cust="count(*)",
        high_risk=count_where(HIGH_RISK),
        avg_score=rounded_mean("credit_score", 0),
        avg_aml=rounded_mean("aml_risk_score", 1),
        pep_cnt=count_where("pep_status = 'PEP'"),
        fmrpep_cnt=count_where("pep_status = 'Former PEP'"),
    )
    percent_expr = "double(round(try_divide(100.0 * high_risk, total_cust), 1))"
    return kpis.selectExpr("*", f"{percent_expr} AS high_risk_pct")


def risk_rating_counts(star: Star) -> DataFrame:
    """Count customers per risk rating, most common first."""
    counts = summarize(star.customers, ["risk_rating"], cnt="count(*)")
    return counts.orderBy(F.desc("cnt"), F.asc_nulls_last("risk_rating"))


def credit_score_histogram(star: Star, width: int = 50) -> DataFrame:
    """Count customers per credit score bucket and label each bucket."""
    buckets = histogram(star.customers, "credit_score", width)
    return buckets.withColumn("label", bucket_label("bucket", width))


def loans_by_status(star: Star, weight: str = "1") -> DataFrame:
    """Summarize loan count, outstanding balance (in billions) and missed payments by status.

    `charted` flags the statuses whose rounded balance is positive and so visible in a chart.
    """
    by_status = summarize(
        star.loans,
        [F.expr("loan_status AS status")],
        loans=f"sum({weight})",
        outstanding_b=rounded_total("outstanding_balance", BILLION, 2, weight),
        missed_payments=f"sum(missed_payments * {weight})",
    )
    return by_status.selectExpr(
        "*", "coalesce(outstanding_b > 0, false) AS charted"
    ).orderBy(F.desc_nulls_last("outstanding_b"), F.asc_nulls_last("status"))


def fraud_by_reason(star: Star, weight: str = "1") -> DataFrame:
    """Return flagged transaction counts and amounts (in millions) by reason, most common first."""
    by_reason = summarize(
        star.transactions.filter("fraud_is_flagged"),
        [F.expr("coalesce(fraud_flag_reason, 'Unspecified') AS reason")],
        flags=f"sum({weight})",
        amount_m=rounded_total("amount", MILLION, 1, weight),
    )
    return by_reason.orderBy(F.desc("flags"), "reason")


def top_risk_exposure(star: Star, count: int = 20, weight: str = "1") -> DataFrame:
    """Return the top high-risk customers by loan balance (rounded millions), ties broken by id."""
    loan_totals = summarize(
        star.loans,
        ["customer_id"],
        loans=f"sum({weight})",
        outstanding_m=rounded_total("outstanding_balance", MILLION, 2, weight),
        missed=f"sum(missed_payments * {weight})",
    )
    customers = star.customers.filter(HIGH_RISK).selectExpr(
        "customer_id",
        "full_name AS name",
        "credit_score",
        "round(aml_risk_score, 1) AS aml_score",
        "pep_status",
    )
    exposures = customers.join(loan_totals, "customer_id")
    return exposures.orderBy(F.desc_nulls_last("outstanding_m"), "customer_id").limit(
        count
    )
