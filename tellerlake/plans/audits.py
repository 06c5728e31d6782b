"""Data quality and log audit jobs."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tellerlake.layers.silver import build_silver_rows
from tellerlake.operators.constraints import ConstraintViolation
from tellerlake.plans.inputs import get_landing_table, load_star
from tellerlake.quality import documents, keys, loads, reconciliation, validation
from tellerlake.schema.fields import ACCOUNT, BENEFICIARY, CUSTOMER, ENTITIES
from tellerlake.schema.star import GOLD_SOURCES
from tellerlake.schema.tables import REFRESH_LOG, silver_spec, snapshot_spec
from tellerlake.sources.inputs import LOAD_ATTEMPTS, RAW_DOCUMENTS, Inputs
from tellerlake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def post_load_validation(
    spark: SparkSession, data_dir: str, must_pass: bool = False
) -> DataFrame:
    """Run all validation checks, log the status and return the row, key and orphan check results.

    With `must_pass`, raise `ConstraintViolation` on failure so a scheduler stops downstream jobs.
    """
    inputs = Inputs(spark, data_dir)
    silver_dfs = {
        entity: inputs.read_as_stored(snapshot_spec(entity)) for entity in GOLD_SOURCES
    }
    report = validation.validate(
        inputs.documents(),
        silver_dfs,
        bronze_name=RAW_DOCUMENTS.name,
        silver_name=lambda entity: snapshot_spec(entity).name,
    )
    failures = [
        f"{row.check_name} of {row.table_name}" for row in report.failures().collect()
    ]
    status = f"failed: {', '.join(failures)}" if failures else "passed"
    logger.info("validation of %s %s", data_dir, status)
    if failures and must_pass:
        raise ConstraintViolation(f"validation {status}")
    return report.results.filter(f"check_name IN {validation.ROW_CHECKS}")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in each snapshot table."""
    inputs = Inputs(spark, data_dir)
    return keys.find_duplicate_keys(
        {entity: inputs.snapshots(entity) for entity in ENTITIES}
    )


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts, transactions and loans with no matching customer."""
    return keys.find_orphan_facts(load_star(spark, data_dir))


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose stated totals do not match the accompanying detail records."""
    inputs = Inputs(spark, data_dir)
    entities = [CUSTOMER, *reconciliation.PRODUCT_LINES]
    snapshot_dfs = {entity: inputs.snapshots(entity) for entity in entities}
    return reconciliation.find_stated_total_mismatches(snapshot_dfs)


def beneficiary_share_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose beneficiary shares do not sum to 100 percent."""
    inputs = Inputs(spark, data_dir)
    accounts_df = inputs.snapshots(ACCOUNT)
    beneficiaries_df = inputs.snapshots(BENEFICIARY)
    return reconciliation.find_beneficiary_share_mismatches(
        accounts_df, beneficiaries_df
    )


def cast_failure_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate silver columns against their declared types and count cast failures per column.

    Actual types are read from the silver table files under `output_dir`. If a table does not exist
    there, the types produced by flattening bronze are checked instead.
    """
    bronze_df = Inputs(spark, data_dir).documents()
    for entity in ENTITIES:
        table = Warehouse.at(spark, output_dir).table(silver_spec(entity))
        silver_df = (
            table.as_stored()
            if table.exists()
            else build_silver_rows(bronze_df, entity)
        )
        if mistyped_cols := validation.find_mistyped_columns(silver_df, entity):
            raise TypeError(
                f"silver columns without their declared type: {mistyped_cols}"
            )
    return documents.count_cast_failures(bronze_df)


def document_dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents deduplication by file timestamp drops, and if they are true duplicates.

    A 'lost' document contains data that never appeared in the legacy warehouse.
    """
    return documents.audit_deduplication(Inputs(spark, data_dir).documents())


def document_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each document header has a date, a version and the correct record count."""
    return documents.check_headers(Inputs(spark, data_dir).documents())


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report JSON keys in customer records that are not mapped to silver, and when they were seen.

    New or misspelled keys would otherwise be dropped silently.
    """
    return documents.detect_schema_drift(Inputs(spark, data_dir).documents())


def stage_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landing files are loaded, failed, ignored or pending."""
    load_log_df = Inputs(spark, data_dir).read(LOAD_ATTEMPTS)
    return loads.stage_backlog(get_landing_table(spark, data_dir), load_log_df)


def latest_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit columns of the three most recently loaded documents."""
    return loads.latest_loads(Inputs(spark, data_dir).documents())


def load_history(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    look_back: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return recent load attempts and whether their files reached bronze.

    The lookback window defaults to the last hour of the log.
    """
    inputs = Inputs(spark, data_dir)
    return loads.load_history(
        inputs.read(LOAD_ATTEMPTS), inputs.documents(), now, look_back
    )


def load_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly bronze ingestion latency and the number of files that took over ten minutes."""
    return loads.load_delays(Inputs(spark, data_dir).documents())


def refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest refreshes of each table."""
    return loads.refresh_history(Inputs(spark, data_dir).read(REFRESH_LOG))
