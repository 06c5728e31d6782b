"""Anti-money laundering (AML) and know-your-customer (KYC) reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.bands import AML_BANDS, Tiers
from tellerlake.operators.aggregates import summarize
from tellerlake.operators.joins import MAX_HOT_KEYS, salted_join
from tellerlake.schema.star import Star
from tellerlake.sources.buckets import task_count
from tellerlake.sources.scratch import stash

# A customer with more than this fraction of an average partition's rows is treated as a hot key.
SKEW_SHARE_THRESHOLD = 0.25

_CUSTOMER_TIME_KEY = ["customer_id", "transaction_timestamp"]
# SQL expressions that split the count `n` and `amount` between original and expiry events.
_WINDOW_COMPONENTS = {
    f"{value}_{event_type}": f"if({condition}, {value}, 0)"
    for value in ("n", "amount")
    for event_type, condition in (("new", "happens"), ("expiring", "NOT happens"))
}


def aml_exposure(star: Star, bands: Tiers = AML_BANDS) -> DataFrame:
    """Summarize customers, deposits and loans by AML band. Scores not in 0-100 are 'Unknown'."""
    deposit_totals = summarize(
        star.accounts,
        ["customer_id"],
        accounts="count(*)",
        balance="sum(current_balance)",
    )
    loan_totals = summarize(
        star.loans, ["customer_id"], loans="count(*)", owed="sum(outstanding_balance)"
    )
    is_valid_score = F.expr("aml_risk_score BETWEEN 0 AND 100")
    band = F.when(is_valid_score, bands.of("aml_risk_score")).otherwise("Unknown")
    customers = star.customers.select("customer_id", band.alias("aml_band"))
    return summarize(
        customers.join(deposit_totals, "customer_id", "left").join(
            loan_totals, "customer_id", "left"
        ),
        ["aml_band"],
        customers="count(*)",
        accounts="coalesce(sum(accounts), 0)",
        total_deposits="sum(balance)",
        loans="coalesce(sum(loans), 0)",
        total_loan_outstanding="sum(owed)",
    )


def compliance_flags(star: Star, as_of: date, aml_threshold: float = 75) -> DataFrame:
    """Return customers with a high AML score, or whose KYC is flagged or had expired by `as_of`."""
    flags = {
        "high_aml": F.col("aml_risk_score") >= aml_threshold,
        "kyc_flagged": F.expr("kyc_status = 'Flagged'"),
        "kyc_expired": F.expr("kyc_status = 'Expired'")
        | (F.col("kyc_expiry_date") < as_of),
    }
    columns = [
        "customer_id",
        "full_name",
        "aml_risk_score",
        "kyc_status",
        "kyc_expiry_date",
    ]
    flagged = (
        star.customers.select(*columns).withColumns(flags).filter(" OR ".join(flags))
    )
    return flagged.fillna(False, list(flags))


def velocity_flags(star: Star, min_count: int = 3) -> DataFrame:
    """Return transactions whose customer made at least `min_count` in the trailing 24 hours.

    The trailing window covers the current day so far plus the remainder of the previous day. Each
    event is therefore emitted twice: at its original time and at its expiry one day later. Within
    a (customer, day) partition, the window total is a forward running sum of original events plus
    a reverse running sum of expiry events, so the cost is linear regardless of burst density.

    Most customers are processed in one partition each, after a single shuffle. To mitigate skew,
    up to `MAX_HOT_KEYS` of the highest-volume customers are partitioned further by minute.
    """
    transactions = star.transactions.select(
        "transaction_id", *_CUSTOMER_TIME_KEY, "amount"
    )
    valid_df = stash(transactions.dropna(subset=_CUSTOMER_TIME_KEY))
    num_partitions = task_count(valid_df)
    hot_keys = (
        summarize(valid_df, ["customer_id"], n="count(*)")
        .filter(F.col("n") > SKEW_SHARE_THRESHOLD * valid_df.count() / num_partitions)
        .orderBy(F.desc("n"), "customer_id")
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(stash(hot_keys.select("customer_id")))
    unskewed_df = valid_df.join(hot_keys, "customer_id", "left_anti").repartition(
        num_partitions, "customer_id"
    )
    skewed_df = valid_df.join(hot_keys, "customer_id", "left_semi")
    return _bursts_by_day(unskewed_df, min_count).unionByName(
        _bursts_by_minute(skewed_df, min_count)
    )


def _bursts_by_day(df: DataFrame, min_count: int) -> DataFrame:
    """Detect bursts with daily running sums. Input partitioned by customer is not reshuffled."""
    events = df.selectExpr(
        "transaction_id", *_CUSTOMER_TIME_KEY, "1 AS n", "abs(amount) AS amount"
    )
    rolling_sum = partial(_rolling_sum_expr, per=["customer_id", "day"])
    return (
        _add_expiry_events(events)
        .selectExpr(
            "*",
            f"{rolling_sum('n')} AS window_count",
            f"{rolling_sum('amount')} AS window_amount",
        )
        .filter(f"happens AND window_count >= {min_count:d}")
        .select("transaction_id", *_CUSTOMER_TIME_KEY, "window_count", "window_amount")
    )


def _bursts_by_minute(df: DataFrame, min_count: int) -> DataFrame:
    """Detect bursts by combining running sums within each minute with the day's minute totals.

    This limits each window partition to one minute of a customer's events, even for hot keys.
    """
    events = _add_expiry_events(
        summarize(df, _CUSTOMER_TIME_KEY, n="count(*)", amount="sum(abs(amount))")
    )
    events = events.selectExpr(
        "*",
        "60 * hour(transaction_timestamp) + minute(transaction_timestamp) AS minute",
    )
    minute_keys = ["customer_id", "day", "minute"]
    sum_within_minute = partial(_rolling_sum_expr, per=minute_keys)
    sum_other_minutes = partial(
        _rolling_sum_expr, per=minute_keys[:2], order=["minute"], up_to="1 PRECEDING"
    )
    minute_offsets = summarize(
        events, minute_keys, **{name: f"sum({name})" for name in _WINDOW_COMPONENTS}
    ).selectExpr(
        *minute_keys,
        f"{sum_other_minutes('n')} AS n_around",
        f"{sum_other_minutes('amount')} AS amount_around",
    )
    bursts = (
        events.join(minute_offsets, minute_keys)
        .selectExpr(
            *_CUSTOMER_TIME_KEY,
            "happens",
            f"n_around + {sum_within_minute('n')} AS window_count",
            f"amount_around + {sum_within_minute('amount')} AS window_amount",
        )
        .filter(f"happens AND window_count >= {min_count:d}")
        .drop("happens")
    )
    return salted_join(
        df.select("transaction_id", *_CUSTOMER_TIME_KEY),
        bursts,
        _CUSTOMER_TIME_KEY,
        "inner",
        "transaction_id",
    )


def _add_expiry_events(rows: DataFrame) -> DataFrame:
    """Add an expiry event (`happens` = false) a day after each row, plus the window components."""
    event_time_expr = (
        "if(happens, transaction_timestamp, transaction_timestamp + INTERVAL 1 DAY)"
    )
    return (
        rows.selectExpr("*", "explode(array(true, false)) AS happens")
        .withColumn("transaction_timestamp", F.expr(event_time_expr))
        .selectExpr(
            "*",
            "date(transaction_timestamp) AS day",
            *(f"{expr} AS {name}" for name, expr in _WINDOW_COMPONENTS.items()),
        )
    )


def _rolling_sum_expr(
    value: str,
    per: Sequence[str],
    order: Sequence[str] = ("transaction_timestamp", "happens"),
    up_to: str = "CURRENT ROW",
) -> str:
    """Build SQL summing a partition's original events so far (with ties) and pending expiries."""
    partition_by = ", ".join(per)
    frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {up_to}"
    sort_orders = {
        "new": ", ".join(order),
        "expiring": ", ".join(f"{key} DESC" for key in order),
    }
    return " + ".join(
        f"nvl(sum({value}_{event_type}) OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame}), 0)"
        for event_type, order_by in sort_orders.items()
    )
