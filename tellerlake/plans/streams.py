"""Streaming jobs that process all available input and return the stored result.

When rerun with the same `output_dir`, each job resumes and processes only new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.legacy.wide import SILVER_WIDE
from tellerlake.operators.aggregates import union_labeled
from tellerlake.plans.inputs import get_landing_table
from tellerlake.reports.views import view
from tellerlake.schema.fields import CUSTOMER, LOAN, TRANSACTION
from tellerlake.schema.star import GOLD_SOURCES, GOLD_TABLES
from tellerlake.schema.tables import BRONZE, snapshot_spec
from tellerlake.sources.inputs import RAW_DOCUMENTS, Inputs
from tellerlake.sources.warehouse import Warehouse
from tellerlake.streaming.exposure import maintain_exposure, read_exposure
from tellerlake.streaming.ingest import ingest, stream_warehouse
from tellerlake.streaming.queries import ON_DEMAND, await_all
from tellerlake.streaming.tables import maintain_gold, maintain_wide
from tellerlake.streaming.trends import maintain_trend, read_trend


def bronze_auto_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest extracts into bronze as they arrive and return the bronze document metadata."""
    warehouse = Warehouse.at(spark, output_dir)
    await_all(ingest(warehouse, get_landing_table(spark, data_dir), lag=ON_DEMAND))
    return warehouse.table(BRONZE).read().drop("json_data", "_copy_data_ts")


def warehouse_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream incoming extracts through bronze, silver and gold, and return the KPI summary."""
    warehouse = Warehouse.at(spark, output_dir)
    stream_warehouse(
        warehouse, get_landing_table(spark, data_dir), until_caught_up=True
    )
    return view("kpi_summary", warehouse.star())


def silver_stream_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the wide silver table from bronze and return its IDs and main amounts.

    When a document is superseded by another with the same file timestamp, its rows are retracted.
    """
    warehouse = Warehouse.at(spark, output_dir)
    await_all(
        maintain_wide(
            warehouse, Inputs(spark, data_dir).stream(RAW_DOCUMENTS), ON_DEMAND
        )
    )
    output_columns = [
        "index_record_ts",
        "_stg_file_name",
        "customer_id",
        "account_id",
        "beneficiary_id",
        "transaction_id",
        "loan_id",
        "card_id",
        "current_balance",
        "transaction_amount",
        "loan_outstanding_balance",
    ]
    return warehouse.table(SILVER_WIDE).read().select(*output_columns)


def gold_stream_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming snapshots into the six gold tables and return the latest version per ID."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    streams = {entity: inputs.stream(snapshot_spec(entity)) for entity in GOLD_SOURCES}
    await_all(*maintain_gold(warehouse, streams, ON_DEMAND))
    star = warehouse.star()
    latest_dfs = {
        table.name: star.table(table).selectExpr(
            f"{table.key} AS business_id",
            "version.record_id",
            "version.index_record_ts",
            f"double({table.measure or 'NULL'}) AS measure",
        )
        for table in GOLD_TABLES
    }
    return union_labeled("table_name", latest_dfs)


def monthly_txn_trends_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the monthly trend as transactions and their corrections arrive."""
    warehouse = Warehouse.at(spark, output_dir)
    transactions_df = Inputs(spark, data_dir).stream(snapshot_spec(TRANSACTION))
    await_all(maintain_trend(warehouse, transactions_df, ON_DEMAND))
    return read_trend(warehouse)


def risk_exposure_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the loan exposure of high-risk customers as ratings and loans change."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    customers_df, loans_df = (
        inputs.stream(snapshot_spec(entity)) for entity in (CUSTOMER, LOAN)
    )
    await_all(maintain_exposure(warehouse, customers_df, loans_df, ON_DEMAND))
    return read_exposure(warehouse)
