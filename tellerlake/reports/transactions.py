"""Transaction trends and breakdowns. Amounts are summed regardless of sign, currency or status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.operators.aggregates import roll_up, summarize, with_shares
from tellerlake.schema.star import Star

TXN_MONTH = "trunc(transaction_date, 'month') AS txn_month"
AT_NIGHT = "hour(transaction_timestamp) < 5"

# 2**14 HyperLogLog registers estimate a distinct count with a standard error below 1%.
_SKETCH_BITS = 14
# Limits the rank error of an approximate percentile to 1/10,000 of the group size.
_PERCENTILE_ACCURACY = 10_000


def channel_mix(star: Star) -> DataFrame:
    """Return each channel's transaction count, total amount and share of both."""
    channel_totals = summarize(
        star.transactions, ["channel"], txn_count="count(*)", total_amount="sum(amount)"
    )
    return with_shares(
        channel_totals, count_share="txn_count", amount_share="total_amount"
    )


def failed_txn_trend(star: Star, failed_statuses: Sequence[str]) -> DataFrame:
    """Return the monthly count and rate of transactions whose status is in `failed_statuses`."""
    flagged_txns = star.transactions.withColumn(
        "failed", F.col("status").isin(*failed_statuses)
    )
    return summarize(
        flagged_txns,
        [F.expr(TXN_MONTH)],
        txn_count="count(*)",
        failed_count="count_if(failed)",
        failed_rate="count_if(failed) / count(*)",
    )


def txn_trends_by_segment_region(star: Star) -> DataFrame:
    """Return monthly transaction volume by channel, customer segment and booking branch region.

    Rows are pre-aggregated before each join to avoid skew from high-volume customers or branches.
    """
    aggs = {"txn_count": "sum(txn_count)", "total_amount": "sum(total_amount)"}
    by_customer = summarize(
        star.transactions,
        [F.expr(TXN_MONTH), "channel", "customer_id", "branch_id"],
        txn_count="count(*)",
        total_amount="sum(amount)",
    ).join(
        star.customers.select("customer_id", "customer_segment"), "customer_id", "left"
    )
    by_branch = summarize(
        by_customer, ["txn_month", "channel", "customer_segment", "branch_id"], **aggs
    ).join(star.branches.select("branch_id", "region"), "branch_id", "left")
    return summarize(
        by_branch, ["txn_month", "channel", "customer_segment", "region"], **aggs
    )


def activity_sketches(star: Star) -> DataFrame:
    """Return the transaction count and a mergeable customer HLL sketch per month and channel."""
    return summarize(
        star.transactions,
        [F.expr(TXN_MONTH), "channel"],
        txn_count="count(*)",
        customers=f"hll_sketch_agg(customer_id, {_SKETCH_BITS})",
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Roll up `activity_sketches` into distinct customer estimates without rescanning the facts."""
    grouping_sets = {
        "month_channel": ["txn_month", "channel"],
        "month": ["txn_month"],
        "channel": ["channel"],
        "total": [],
    }
    return roll_up(
        sketches,
        grouping_sets,
        txn_count="coalesce(sum(txn_count), 0)",
        active_customers="hll_sketch_estimate(hll_union_agg(customers, true))",
    )


def amount_percentiles(star: Star) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per type and channel, for setting review thresholds."""
    percentiles = summarize(
        star.transactions.filter("amount IS NOT NULL"),
        ["transaction_type", "channel"],
        txn_count="count(*)",
        found=f"percentile_approx(amount, array(0.5, 0.9, 0.99), {_PERCENTILE_ACCURACY})",
    )
    return percentiles.selectExpr(
        "* EXCEPT (found)", "found[0] AS p50", "found[1] AS p90", "found[2] AS p99"
    )
