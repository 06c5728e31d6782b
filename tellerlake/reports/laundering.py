"""Detect three money laundering patterns in the transaction monitoring feed.

Transactions are pre-aggregated by customer and day before any window function runs, so even the
highest-volume customer contributes only one row per day to a window partition.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.models.anomalies import REPORTING_THRESHOLD
from tellerlake.operators.aggregates import summarize
from tellerlake.operators.ranking import latest_per_key


class AlertPattern(NamedTuple):
    """Alert criteria: at least `min_hits` within `days`, making up over half of eligible events."""

    days: int
    min_hits: int


PATTERNS = {
    # Deposits up to 10% below the reporting threshold, out of all deposits.
    "structuring": AlertPattern(days=14, min_hits=3),
    # Days when large deposits are wired out again, out of all days with large deposits. A single
    # occurrence may be legitimate, e.g. a house purchase.
    "pass_through": AlertPattern(days=60, min_hits=2),
    # International transfers and wires, out of all transfers and wires. Excludes travel purchases.
    "foreign_burst": AlertPattern(days=7, min_hits=4),
}


def laundering_alerts(feed: DataFrame) -> DataFrame:
    """Return the alert window with the most `hits` per customer and pattern (the latest if tied).

    Only completed transactions with a customer, a timestamp and a positive amount are included.
    Feed records are deduplicated, and transaction types are matched case-insensitively. `amount`
    is the total value of the hits.
    """

    def build_window_expr(aggregate: str) -> str:
        window_spec = "PARTITION BY customer_id, pattern ORDER BY unix_date(day)"
        cases = (
            f"WHEN '{name}' THEN {aggregate} OVER ({window_spec} RANGE {pattern.days - 1} PRECEDING)"
            for name, pattern in PATTERNS.items()
        )
        return f"CASE pattern {' '.join(cases)} END"

    windows = _daily_hits(feed).selectExpr(
        "customer_id",
        "pattern",
        f"{build_window_expr('min(if(found > 0, day, NULL))')} AS first_day",
        "if(found > 0, day, NULL) AS last_day",
        f"{build_window_expr('sum(found)')} AS hits",
        f"{build_window_expr('sum(seen)')} AS occasions",
        f"{build_window_expr('sum(moved)')} AS amount",
    )
    min_hit_conditions = (
        f"pattern = '{name}' AND hits >= {pattern.min_hits}"
        for name, pattern in PATTERNS.items()
    )
    alerts = windows.filter("last_day IS NOT NULL AND 2 * hits > occasions")
    alerts = alerts.filter(" OR ".join(min_hit_conditions))
    return latest_per_key(alerts, ["customer_id", "pattern"], ["hits", "last_day"])


def _daily_hits(feed: DataFrame) -> DataFrame:
    """Aggregate transactions by customer, day and pattern.

    `seen` counts eligible events, `found` counts hits and `moved` is the total value of the hits.
    """
    completed = feed.filter(
        "transaction_status = 'Completed' AND transaction_amount > 0"
    ).select(
        "record_id",
        "customer_id",
        F.to_date("transaction_timestamp").alias("day"),
        F.lower("transaction_type").alias("kind"),
        F.col("transaction_amount").alias("amount"),
        "is_international",
    )
    is_deposit = "kind = 'deposit'"
    is_transfer = "kind IN ('transfer', 'wire')"
    is_near_threshold = (
        f"amount >= 0.9 * {REPORTING_THRESHOLD} AND amount < {REPORTING_THRESHOLD}"
    )
    is_structuring = f"{is_deposit} AND {is_near_threshold}"
    is_foreign_transfer = f"{is_transfer} AND is_international"
    deposit_total, wire_total = (
        f"sum(if({condition}, amount, 0))"
        for condition in (is_deposit, "kind = 'wire'")
    )
    is_large_inflow = f"{deposit_total} >= {REPORTING_THRESHOLD}"
    is_pass_through = f"{is_large_inflow} AND {wire_total} BETWEEN 0.8 * {deposit_total} AND {deposit_total}"

    def build_metrics_struct(events: str, hits: str, amount: str) -> str:
        return f"struct(bigint({events}) AS seen, bigint({hits}) AS found, {amount} AS moved)"

    def aggregate_hits(is_eligible: str, is_hit: str) -> str:
        return build_metrics_struct(
            f"count_if({is_eligible})",
            f"count_if({is_hit})",
            f"sum(if({is_hit}, amount, 0))",
        )

    daily_metrics = summarize(
        completed.dropna(subset=["customer_id", "day"]).distinct(),
        ["customer_id", "day"],
        structuring=aggregate_hits(is_deposit, is_structuring),
        pass_through=build_metrics_struct(
            is_large_inflow, is_pass_through, f"if({is_pass_through}, {wire_total}, 0)"
        ),
        foreign_burst=aggregate_hits(is_transfer, is_foreign_transfer),
    )
    unpivoted = daily_metrics.unpivot(
        ["customer_id", "day"], list(PATTERNS), "pattern", "tally"
    )
    return unpivoted.select("customer_id", "day", "pattern", "tally.*").filter(
        "seen > 0"
    )
