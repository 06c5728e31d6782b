"""Reconcile detail records against their expected totals."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tellerlake.layers.gold import current_snapshots
from tellerlake.operators.aggregates import summarize, union_labeled
from tellerlake.schema.fields import ACCOUNT, CARD, CUSTOMER, LOAN, Entity

_BALANCE_TOLERANCE = 0.005


class ProductLine(NamedTuple):
    """Column names for a product's customer-level count and balance, and its detail balance."""

    stated_count: str
    stated_balance: str
    balance: str


PRODUCT_LINES = {
    ACCOUNT: ProductLine("total_accounts", "total_deposit_balance", "current_balance"),
    LOAN: ProductLine(
        "total_loans", "total_loan_outstanding", "loan_outstanding_balance"
    ),
    CARD: ProductLine(
        "total_credit_cards", "total_credit_card_balance", "card_current_balance"
    ),
}


def find_stated_total_mismatches(snapshots: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return product lines whose totals in a customer's latest record differ from the details."""
    details = {
        entity.plural: snapshots[entity].selectExpr(
            "record_id", "customer_record_id", f"{line.balance} AS balance"
        )
        for entity, line in PRODUCT_LINES.items()
    }
    join_keys = ["customer_record_id", "product_line"]
    actual_totals = summarize(
        union_labeled("product_line", details).distinct(),
        join_keys,
        n="count(*)",
        total="sum(balance)",
    )
    stack_args = ", ".join(
        f"'{entity.plural}', {line.stated_count}, {line.stated_balance}"
        for entity, line in PRODUCT_LINES.items()
    )
    stated_totals = current_snapshots(snapshots[CUSTOMER], CUSTOMER).selectExpr(
        "customer_id",
        "record_id AS customer_record_id",
        f"stack({len(PRODUCT_LINES)}, {stack_args}) AS (product_line, stated_count, stated_balance)",
    )
    comparison = stated_totals.join(actual_totals, join_keys, "left").selectExpr(
        "customer_id",
        "product_line",
        "stated_count",
        "coalesce(n, 0) AS found_count",
        "stated_balance",
        "coalesce(total, 0) AS found_balance",
    )
    return comparison.filter(
        f"stated_count != found_count OR abs(stated_balance - found_balance) > {_BALANCE_TOLERANCE}"
    )


def find_beneficiary_share_mismatches(
    accounts: DataFrame, beneficiaries: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Return accounts whose latest snapshot has beneficiaries with shares not summing to 100.

    `tolerance` is in percentage points. The default allows for rounding, e.g. 3 x 33.33.
    """
    shares = summarize(
        beneficiaries.select(
            "record_id", "account_record_id", "beneficiary_percentage"
        ).distinct(),
        ["account_record_id"],
        beneficiaries="count(*)",
        total_share="coalesce(sum(beneficiary_percentage), 0)",
    )
    current_accounts = current_snapshots(accounts, ACCOUNT).selectExpr(
        "account_id", "customer_id", "record_id AS account_record_id"
    )
    mismatches = shares.filter(f"abs(total_share - 100) > {tolerance:f}")
    return current_accounts.join(mismatches, "account_record_id").drop(
        "account_record_id"
    )
