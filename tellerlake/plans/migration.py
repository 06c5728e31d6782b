"""Jobs that reproduce legacy warehouse results, including duplicates, to reconcile a migration."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tellerlake.legacy import reports
from tellerlake.legacy.gaps import fact_gaps
from tellerlake.legacy.star import build_legacy_star, expand_weighted_rows
from tellerlake.legacy.wide import SILVER_WIDE, one_per_file_time, build_wide_rows
from tellerlake.schema.star import FACTS
from tellerlake.session import run_concurrently
from tellerlake.sources.inputs import Inputs
from tellerlake.sources.scratch import stash, workspace
from tellerlake.sources.warehouse import Warehouse


def silver_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 174-column wide table, the Cartesian product of each customer's arrays."""
    target_table = Warehouse.at(spark, output_dir, prefix="legacy_").table(SILVER_WIDE)
    target_table.replace(
        build_wide_rows(one_per_file_time(Inputs(spark, data_dir).documents()))
    )
    return target_table.read()


def gold_facts_as_written(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three fact tables with their duplicates and report how often each entity repeats.

    In every extract, an entity has one row per combination of its customer's other products.
    """
    warehouse = Warehouse.at(spark, output_dir, prefix="legacy_")
    columns = {column for fact in FACTS for column in fact.columns.values()}
    with workspace(spark) as scratch:
        star = build_legacy_star(Inputs(spark, data_dir).documents(), columns, scratch)
        fact_dfs = {fact.name: expand_weighted_rows(star.table(fact)) for fact in FACTS}
        run_concurrently(
            spark, [partial(warehouse.save, *fact) for fact in fact_dfs.items()]
        )
        return stash(reports.fact_repeats(star))


def kpi_summary_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy KPI view, with its join fan-out across the three fact tables."""
    return reports.kpi_summary(Inputs(spark, data_dir).documents())


def regional_perf_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy branch view, with its join fan-out across accounts, loans and branches."""
    return reports.regional_perf(Inputs(spark, data_dir).documents())


def loan_portfolio_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy loan portfolio view."""
    return reports.loan_portfolio(Inputs(spark, data_dir).documents())


def monthly_txn_trends_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy monthly transaction trend view."""
    return reports.monthly_txn_trends(Inputs(spark, data_dir).documents())


def loans_by_status_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy dashboard's loan status table."""
    return reports.loans_by_status(Inputs(spark, data_dir).documents())


def fraud_by_reason_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy dashboard's fraud table."""
    return reports.fraud_by_reason(Inputs(spark, data_dir).documents())


def top_risk_exposure_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy dashboard's top 20 risk exposures."""
    return reports.top_risk_exposure(Inputs(spark, data_dir).documents())


def migration_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overstatement and the number of missing entities in each legacy fact table."""
    return fact_gaps(Inputs(spark, data_dir).documents())
