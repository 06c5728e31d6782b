"""Definitions and train/test datasets for the three prediction tasks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tellerlake.models.features import log_amount
from tellerlake.models.supervised import Task
from tellerlake.operators.joins import salted_join
from tellerlake.reports.portfolio import AT_RISK
from tellerlake.reports.transactions import AT_NIGHT
from tellerlake.schema.star import Star


def _passthrough_features(*columns: str) -> dict[str, str]:
    return {column: column for column in columns}


# Use only features known at loan origination: repayment status would leak the label.
LOAN_DEFAULT = Task(
    name="loan_default",
    key="loan_id",
    label="at_risk",
    prediction="probability",
    classify=True,
    numeric={
        **_passthrough_features("credit_score", "interest_rate", "term_months"),
        "amount": log_amount("loan_amount"),
        "income": log_amount("annual_income"),
    },
    categorical=("loan_type", "risk_rating", "employment_status"),
    ridge=0.05,
)

FRAUD_FLAG = Task(
    name="fraud_flag",
    key="transaction_id",
    label="fraud_is_flagged",
    prediction="score",
    classify=True,
    numeric={"size": "log1p(abs(amount))"},
    categorical=(
        "transaction_type",
        "channel",
        "is_international",
        "merchant_category",
        AT_NIGHT,
    ),
    ridge=0.01,
)

CHURN_SCORE = Task(
    name="churn_score",
    key="customer_id",
    label="churn_risk_score",
    prediction="predicted_score",
    classify=False,
    numeric={
        **_passthrough_features(
            "age", "total_accounts", "total_loans", "total_credit_cards"
        ),
        "tenure": "datediff(index_record_ts, onboarding_date)",
        "idle_days": "datediff(index_record_ts, last_login_date)",
        "idleness": log_amount("datediff(index_record_ts, last_login_date)"),
        "deposits": log_amount("total_deposit_balance"),
        "debt": log_amount("total_loan_outstanding"),
    },
    categorical=(
        "has_mobile_app",
        "has_online_banking",
        "customer_segment",
        "last_login_date IS NULL",
    ),
    ridge=0.001,
)


def loan_examples(star: Star, train_before: date = date(2023, 7, 1)) -> DataFrame:
    """Join loans to borrower features; labeled loans before `train_before` form the train split."""
    borrowers_df = star.customers.select(
        "customer_id",
        "credit_score",
        "annual_income",
        "risk_rating",
        "employment_status",
    )
    loans_df = star.loans.selectExpr(
        "loan_id",
        "customer_id",
        "loan_type",
        "loan_amount",
        "interest_rate",
        "term_months",
        f"{AT_RISK} AS at_risk",
        _split_by_date("loan_status", "disbursement_date", train_before),
    )
    return salted_join(loans_df, borrowers_df, ["customer_id"], "left", "loan_id")


def fraud_examples(star: Star, train_before: date = date(2024, 1, 1)) -> DataFrame:
    """Return all transactions; labeled ones before `train_before` form the train split."""
    return star.transactions.selectExpr(
        "transaction_id",
        "amount",
        "transaction_type",
        "channel",
        "transaction_timestamp",
        "is_international",
        "merchant_category",
        "fraud_is_flagged",
        _split_by_date("fraud_is_flagged", "transaction_date", train_before),
    )


def churn_examples(customers_df: DataFrame) -> DataFrame:
    """Build the churn dataset from current customer snapshots.

    Scored customers whose id ends in 0 or 5 are held out as the test split.
    """
    split_expr = """CASE WHEN churn_risk_score IS NULL THEN 'missing'
                    WHEN right(customer_id, 1) IN ('0', '5') THEN 'test' ELSE 'train' END"""
    input_cols = [
        "age",
        "onboarding_date",
        "last_login_date",
        "index_record_ts",
        "customer_segment",
        "has_mobile_app",
        "has_online_banking",
        "total_accounts",
        "total_loans",
        "total_credit_cards",
        "total_deposit_balance",
        "total_loan_outstanding",
    ]
    return customers_df.selectExpr(
        "customer_id", *input_cols, "churn_risk_score", f"{split_expr} AS split"
    )


def _split_by_date(label_col: str, date_col: str, train_before: date) -> str:
    return f"if({label_col} IS NOT NULL AND {date_col} < DATE '{train_before}', 'train', 'test') AS split"
