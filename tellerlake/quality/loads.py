"""Monitoring queries for recent loads, table refreshes and the landing backlog."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.literals import timestamp_literal
from tellerlake.operators.aggregates import summarize, union_all
from tellerlake.operators.constraints import require_filled
from tellerlake.operators.joins import salted_join
from tellerlake.operators.ranking import latest_per_key, top_per_key
from tellerlake.operators.timeline import with_running_count
from tellerlake.schema.tables import BRONZE, FILE_KEY, LOAD_ATTEMPT_COLUMNS
from tellerlake.sources.landing import Landing


def stage_backlog(landing: Landing, load_log: DataFrame) -> DataFrame:
    """Return each landed file's state: 'Ignored', 'Waiting' or its latest load status.

    Only attempts logged under the file's name since it was last modified are counted. A running
    count per file name avoids joining file versions to attempts, which would be expensive for
    paths that are frequently overwritten and retried.
    """
    events = union_all(
        [
            landing.listing(),
            load_log.selectExpr(
                "file_name", "last_load_time AS modified_at", "1 AS attempt"
            ),
        ]
    )
    timeline = summarize(
        events, FILE_KEY, size_bytes="max(size_bytes)", tried="count(attempt)"
    )
    files = with_running_count(timeline, *FILE_KEY, "tried", "since", backwards=True)
    latest_attempts = latest_per_key(
        load_log, ["file_name"], ["last_load_time", "load_id"]
    )
    state_expr = "CASE WHEN NOT wanted THEN 'Ignored' WHEN since = 0 THEN 'Waiting' ELSE status END"
    return (
        salted_join(
            files.filter("size_bytes IS NOT NULL"),
            latest_attempts.select("file_name", "status", "last_load_time"),
            ["file_name"],
            "left",
            "modified_at",
        )
        .withColumn("wanted", landing.wanted.matches())
        .selectExpr(
            *FILE_KEY,
            "size_bytes",
            f"{state_expr} AS state",
            "if(wanted, since, 0) AS attempts",
            "if(wanted AND since > 0, last_load_time, NULL) AS last_load_time",
        )
    )


def latest_loads(bronze: DataFrame, count: int = 3) -> DataFrame:
    """Return audit columns for the last documents loaded, failing if a required value is missing."""
    audit = bronze.select(
        "id",
        "index_record_ts",
        "record_count",
        "json_version",
        "_stg_file_name",
        "_copy_data_ts",
    )
    latest = audit.orderBy(F.desc_nulls_last("_copy_data_ts"), F.desc("id")).limit(
        count
    )
    return require_filled(
        latest, [name for name in BRONZE.required if name in latest.columns]
    )


def load_history(
    load_log: DataFrame,
    bronze: DataFrame,
    now: datetime | None = None,
    lookback: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return recent load attempts, newest first, with the bronze row count for each file name.

    If `now` is omitted, the lookback is measured from the latest attempt in the log.
    """
    if now is None:
        reference_time = load_log.selectExpr("max(last_load_time)").scalar()
    else:
        reference_time = F.expr(timestamp_literal(now))
    recent_attempts = load_log.filter(
        F.col("last_load_time") >= reference_time - F.lit(lookback)
    )
    row_counts = summarize(
        bronze, [F.expr("_stg_file_name AS file_name")], bronze_rows="count(*)"
    )
    return (
        salted_join(recent_attempts, row_counts, ["file_name"], "left", "load_id")
        .selectExpr(*LOAD_ATTEMPT_COLUMNS, "coalesce(bronze_rows, 0) AS bronze_rows")
        .orderBy(F.desc("last_load_time"), F.desc("load_id"))
    )


def load_delays(bronze: DataFrame, sla: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Summarize ingestion latency, from file timestamp to bronze load, by load month.

    Documents without a load time are grouped under a null month.
    """
    delay_expr = "CAST(_copy_data_ts - index_record_ts AS decimal(20, 6))"
    return summarize(
        bronze,
        [F.expr("trunc(date(_copy_data_ts), 'month') AS load_month")],
        documents="count(*)",
        late_documents=f"count_if({delay_expr} > {sla.total_seconds():f})",
        avg_delay_seconds=f"avg(double({delay_expr}))",
        max_delay_seconds=f"max(double({delay_expr}))",
    )


def refresh_history(refresh_log: DataFrame, count: int = 5) -> DataFrame:
    """Return each table's latest refreshes in any state, ranked by `recency` (1 is the latest)."""
    order_by = ["refresh_start_time", "refresh_id"]
    latest = top_per_key(refresh_log, ["table_name"], order_by, count, "recency")
    return latest.selectExpr(
        "refresh_id",
        "table_name",
        "recency",
        "* EXCEPT (refresh_id, table_name, recency)",
    )
