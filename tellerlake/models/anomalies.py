"""Anomaly detection that ranks customers by how far their transactions deviate from their segment.

Each signal is measured in standard deviations above the segment baseline. Scoring is one-sided:
only values higher than those of peers count as suspicious.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tellerlake.operators.aggregates import summarize
from tellerlake.operators.joins import salted_join
from tellerlake.operators.ranking import with_exclusive_prefix_sum
from tellerlake.reports.transactions import AT_NIGHT
from tellerlake.schema.star import Star
from tellerlake.sources.scratch import Workspace, stash, workspace

# Cash of this amount or more must be reported, so amounts just below it suggest structuring.
REPORTING_THRESHOLD = 10_000

# Per-customer metrics, compared with the segment's mean and standard deviation.
LEVELS = {
    "frequency": "log1p(count(*))",
    "volume": "log1p(coalesce(sum(abs(amount)), 0))",
    "largest_amount": "log1p(coalesce(max(abs(amount)), 0))",
}

# Transaction predicates. Observed counts are compared with those expected at the segment's rate.
SHARES = {
    "international_share": "is_international",
    "night_share": AT_NIGHT,
    "wire_share": "transaction_type = 'Wire'",
    "near_threshold_share": (
        f"abs(amount) >= 0.9 * {REPORTING_THRESHOLD} AND abs(amount) < {REPORTING_THRESHOLD}"
    ),
}


def rank_anomalies(star: Star) -> DataFrame:
    """Score every customer who has transactions, and rank them within their segment.

    `anomaly_score` is the L2 norm of a customer's positive deviations, and `main_signal` names the
    largest. `segment_rank` is 1 for the most anomalous, and ties share a rank. Customers with a
    null segment form their own peer group.
    """
    customer_metrics = summarize(
        star.transactions,
        ["customer_id"],
        transactions="count(*)",
        total_amount="sum(abs(amount))",
        **LEVELS,
        **{name: f"count_if({condition})" for name, condition in SHARES.items()},
    )
    segments = star.customers.selectExpr(
        "customer_id", "struct(customer_segment) AS peers"
    )
    with workspace(customer_metrics.sparkSession) as scratch:
        profiles = scratch.keep(customer_metrics.join(segments, "customer_id"))
        enriched = salted_join(
            profiles, _compute_peer_stats(profiles), ["peers"], "inner", "customer_id"
        )
        ranked = _with_rank(scratch.keep(_with_score(enriched)), scratch)
        return stash(
            ranked.select(
                "customer_id",
                "peers.customer_segment",
                "transactions",
                "total_amount",
                "anomaly_score",
                "main_signal",
                "segment_rank",
                "peer_count",
            )
        )


def _compute_peer_stats(profiles: DataFrame) -> DataFrame:
    return summarize(
        profiles,
        ["peers"],
        peer_count="count(*)",
        **{f"{name}_mean": f"avg({name})" for name in LEVELS},
        **{f"{name}_deviation": f"stddev_pop({name})" for name in LEVELS},
        **{f"{name}_usual": f"sum({name}) / sum(transactions)" for name in SHARES},
    )


def _with_score(profiles: DataFrame) -> DataFrame:
    excess_exprs = {name: _level_excess(name) for name in LEVELS}
    excess_exprs |= {name: _share_excess(name) for name in SHARES}
    clipped_exprs = [
        f"greatest({sql}, 0) AS {name}_excess" for name, sql in excess_exprs.items()
    ]
    sum_of_squares = " + ".join(f"pow({name}_excess, 2)" for name in excess_exprs)
    signal_structs = ", ".join(
        f"struct({name}_excess AS excess, '{name}' AS name)" for name in excess_exprs
    )
    return (
        profiles.selectExpr("*", *clipped_exprs)
        .selectExpr("*", f"sqrt({sum_of_squares}) AS anomaly_score")
        .selectExpr(
            "*",
            f"if(anomaly_score > 0, greatest({signal_structs}).name, NULL) AS main_signal",
        )
    )


def _level_excess(name: str) -> str:
    """Return SQL for the z-score, using 0 at near-zero variance to ignore floating-point noise."""
    return f"if({name}_deviation > 1e-9, ({name} - {name}_mean) / {name}_deviation, 0)"


def _share_excess(name: str) -> str:
    """Return SQL for the Poisson deviance residual, clipped at 0.

    Unlike a z-score, it is not inflated by a single rare event.
    """
    expected = f"({name}_usual * transactions)"
    deviance = f"2 * ({name} * ln({name} / {expected}) - ({name} - {expected}))"
    return f"if({name} > {expected}, sqrt(greatest({deviance}, 0)), 0)"


def _with_rank(scored: DataFrame, scratch: Workspace) -> DataFrame:
    join_keys = ["peers", "anomaly_score"]
    score_counts = with_exclusive_prefix_sum(
        summarize(scored, join_keys, tied="count(*)"),
        *join_keys,
        "tied",
        "lower",
        scratch,
    )
    return salted_join(
        scored, score_counts, join_keys, "inner", "customer_id"
    ).selectExpr("*", "peer_count - lower - tied + 1 AS segment_rank")
