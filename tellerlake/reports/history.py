"""Historical reports over accumulated extracts. These read snapshots rather than gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.layers.gold import SNAPSHOT_ORDER
from tellerlake.operators.aggregates import summarize
from tellerlake.operators.ranking import latest_per_key
from tellerlake.operators.timeline import with_neighbours, with_running_count

_EXTRACT_TIME = "index_record_ts"


def risk_history(customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's risk rating and compliance statuses.

    Versions are numbered from 1 and have contiguous validity periods. The latest is open-ended.
    """
    states = _deduplicate_per_extract(customers, "customer_id").selectExpr(
        "customer_id",
        _EXTRACT_TIME,
        "struct(risk_rating, kyc_status, pep_status) AS state",
    )
    change_flags = with_neighbours(
        states, "customer_id", _EXTRACT_TIME, ["state"]
    ).selectExpr(
        "* EXCEPT (previous, next)",
        "int(state IS DISTINCT FROM previous.state) AS starts_period",
        f"next.{_EXTRACT_TIME} AS until",
    )
    versioned = with_running_count(
        change_flags, "customer_id", _EXTRACT_TIME, "starts_period", "period"
    )
    periods = summarize(
        versioned,
        ["customer_id", "period", "state"],
        valid_from=f"min({_EXTRACT_TIME})",
        valid_to=f"max_by(until, {_EXTRACT_TIME})",
        extracts="count(*)",
    )
    return periods.selectExpr(
        "customer_id",
        "int(period) AS version",
        "state.*",
        "valid_from",
        "valid_to",
        "extracts",
    )


def loan_status_transitions(loans: DataFrame) -> DataFrame:
    """Compute loan status roll rates between consecutive extracts, including unchanged statuses."""
    statuses = _deduplicate_per_extract(loans, "loan_id").select(
        "loan_id", _EXTRACT_TIME, "loan_status", "loan_outstanding_balance"
    )
    with_previous = with_neighbours(statuses, "loan_id", _EXTRACT_TIME, ["loan_status"])
    transitions = summarize(
        with_previous.filter("previous IS NOT NULL"),
        [
            F.expr("previous.loan_status AS from_status"),
            F.expr("loan_status AS to_status"),
        ],
        transitions="count(*)",
        loans="count(DISTINCT loan_id)",
        outstanding="sum(loan_outstanding_balance)",
    )
    share_expr = "transitions / sum(transitions) OVER (PARTITION BY from_status)"
    return transitions.selectExpr("*", f"{share_expr} AS share")


def month_end_aum(accounts: DataFrame) -> DataFrame:
    """Compute month-end assets under management (AUM) by product type.

    Each account's last known state is forward-filled. States covering the same date range are
    aggregated before being exploded into months, which avoids a row per account per month.
    """
    valid_accounts = accounts.filter("account_id IS NOT NULL").selectExpr(
        "*", f"trunc(date({_EXTRACT_TIME}), 'month') AS month"
    )
    month_end_states = latest_per_key(
        valid_accounts, ["account_id", "month"], SNAPSHOT_ORDER
    ).selectExpr(
        "*",
        "add_months(lead(month) OVER (PARTITION BY account_id ORDER BY month), -1) AS until",
    )
    periods = summarize(
        month_end_states,
        ["product_type", "month", "until"],
        accounts="count(*)",
        aum="sum(current_balance)",
    ).withColumn(
        "until", F.coalesce("until", valid_accounts.selectExpr("max(month)").scalar())
    )
    monthly = periods.selectExpr(
        "*", "explode(sequence(0, int(months_between(until, month)))) AS months_on"
    )
    return summarize(
        monthly,
        [F.expr("last_day(add_months(month, months_on)) AS month_end"), "product_type"],
        accounts="sum(accounts)",
        aum="sum(aum)",
    )


def _deduplicate_per_extract(snapshots: DataFrame, key: str) -> DataFrame:
    valid_snapshots = snapshots.filter(f"{key} IS NOT NULL")
    return latest_per_key(valid_snapshots, [key, _EXTRACT_TIME], ["record_id"])
