"""Jobs that process multiple warehouse layers in a single run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tellerlake.functions.literals import timestamp_literal
from tellerlake.functions.rules import CustomerPolicy
from tellerlake.layers.bronze import import_bronze, load_landing
from tellerlake.layers.build import build_warehouse, refresh_warehouse
from tellerlake.layers.gold import merge_into_gold
from tellerlake.operators.aggregates import combine_summaries, union_all, union_labeled
from tellerlake.operators.describe import unpivot_report, column_profile
from tellerlake.plans.inputs import get_landing_table
from tellerlake.quality import changes
from tellerlake.reports import dashboard, stored, views
from tellerlake.reports.sql_functions import probe_calendar_and_functions
from tellerlake.schema.fields import CUSTOMER, LOAN
from tellerlake.schema.star import (
    DIM_CUSTOMER,
    FACTS,
    GOLD_SOURCES,
    GOLD_TABLES,
    GoldTable,
)
from tellerlake.schema.tables import BRONZE
from tellerlake.sources.inputs import Inputs
from tellerlake.sources.scratch import stash
from tellerlake.sources.warehouse import Warehouse

_CUSTOMERS_AND_FACTS = (DIM_CUSTOMER, *FACTS)


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = "bank_",
    database: str = "default",
) -> DataFrame:
    """Build all layers and views from the landed files and return each table's control totals."""
    warehouse = Warehouse.at(spark, output_dir, prefix, database)
    build_warehouse(warehouse, get_landing_table(spark, data_dir))
    return changes.compute_control_totals(warehouse)


def warehouse_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the warehouse and unpivot the six risk dashboard reports to one row per cell."""
    warehouse = Warehouse.at(spark, output_dir)
    build_warehouse(warehouse, get_landing_table(spark, data_dir))
    report_dfs = stored.run_reports(warehouse, stored.DASHBOARD_REPORTS)
    return union_labeled(
        "report", {name: unpivot_report(df) for name, df in report_dfs.items()}
    )


def warehouse_history_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the warehouse, write the six history reports, and profile each column.

    The profiles let monitoring confirm that each report exists and has plausible data.
    """
    warehouse = Warehouse.at(spark, output_dir)
    build_warehouse(warehouse, get_landing_table(spark, data_dir))
    report_dfs = stored.store_reports(warehouse, stored.HISTORY_REPORTS)
    return union_labeled(
        "report", {name: column_profile(df) for name, df in report_dfs.items()}
    )


def warehouse_calendar_and_functions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = "desk_",
    database: str = "default",
    policy: CustomerPolicy = CustomerPolicy(),
) -> DataFrame:
    """Build and publish the warehouse, then smoke-test its date dimension and SQL functions.

    Queries them by name, as analysts do, and returns the day count per quarter and the row count
    per result value of each function.
    """
    warehouse = Warehouse.at(spark, output_dir, prefix, database)
    build_warehouse(warehouse, get_landing_table(spark, data_dir), policy=policy)
    return probe_calendar_and_functions(warehouse, policy)


def warehouse_full_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fully reload an existing warehouse from the landed files and compare it before and after.

    `ids_dropped` counts IDs present only before the reload; `ids_added` counts new IDs.
    """
    warehouse = _build_warehouse_from_bronze(spark, data_dir, output_dir)
    before_dfs = _read_gold_tables(warehouse, GOLD_TABLES)
    baseline_df = _row_counts(warehouse, before_dfs)
    build_warehouse(warehouse, get_landing_table(spark, data_dir), reload=True)
    after_dfs = _read_gold_tables(warehouse, GOLD_TABLES)
    counts_df = changes.compare_row_counts(
        baseline_df, _row_counts(warehouse, after_dfs)
    )
    return combine_summaries(
        [counts_df, changes.count_id_changes(before_dfs, after_dfs)], ["table_name"]
    ).selectExpr(
        "table_name",
        "rows_before",
        "rows_after",
        f"if(table_name = '{BRONZE.name}', NULL, coalesce(ids_dropped, 0)) AS ids_dropped",
        f"if(table_name = '{BRONZE.name}', NULL, coalesce(ids_added, 0)) AS ids_added",
    )


def incremental_load_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load new files and compare row counts to show that the data reached gold.

    Duplicate content resent under a new file name increases the row count in bronze but not gold.
    """
    warehouse = _build_warehouse_from_bronze(spark, data_dir, output_dir)
    baseline_df = warehouse.save(
        "baseline_counts",
        _row_counts(warehouse, _read_gold_tables(warehouse, _CUSTOMERS_AND_FACTS)),
    )
    build_warehouse(warehouse, get_landing_table(spark, data_dir))
    counts_df = _row_counts(
        warehouse, _read_gold_tables(warehouse, _CUSTOMERS_AND_FACTS)
    )
    return changes.compare_row_counts(baseline_df, counts_df)


def top_risk_exposure_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the landed files and return the top 20 high-risk customers by loan exposure."""
    warehouse = Warehouse.at(spark, output_dir)
    load_landing(warehouse, get_landing_table(spark, data_dir))
    refresh_warehouse(warehouse, [CUSTOMER, LOAN])
    return dashboard.top_risk_exposure(warehouse.star())


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increment_from: datetime = datetime(2024, 12, 25),
) -> DataFrame:
    """Backfill gold, upsert rows loaded since `increment_from`, and return each ID's merge action.

    An ID is 'stale' if all its incoming rows are from extracts older than the version in gold.
    """
    warehouse = Warehouse.at(spark, output_dir)
    tables = _CUSTOMERS_AND_FACTS
    snapshots = {
        entity: Inputs(spark, data_dir).snapshots(entity) for entity in GOLD_SOURCES
    }
    is_new = f"_copy_data_ts >= {timestamp_literal(increment_from)}"
    backfill_dfs = {
        entity: df.filter(f"({is_new}) IS NOT TRUE") for entity, df in snapshots.items()
    }
    incremental_dfs = {entity: df.filter(is_new) for entity, df in snapshots.items()}

    merge_into_gold(warehouse, backfill_dfs, tables, full=True)
    action_dfs = []

    def record_merge_actions(table: GoldTable, comparison_df: DataFrame) -> None:
        action_dfs.append(stash(changes.classify_merge_actions(table, comparison_df)))

    merge_into_gold(
        warehouse, incremental_dfs, tables, on_compared=record_merge_actions
    )
    return union_all(action_dfs)


def publish_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = "mart_",
    database: str = "default",
) -> DataFrame:
    """Build gold from the snapshots, publish its six views, and check that each can be queried."""
    warehouse = Warehouse.at(spark, output_dir, prefix, database)
    snapshots = {
        entity: Inputs(spark, data_dir).snapshots(entity) for entity in GOLD_SOURCES
    }
    merge_into_gold(warehouse, snapshots, full=True)
    views.publish_views(warehouse)
    return views.probe_views(warehouse)


def _build_warehouse_from_bronze(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    """Build all warehouse layers from the bronze table in `data_dir`."""
    warehouse = Warehouse.at(spark, output_dir)
    import_bronze(warehouse, Inputs(spark, data_dir).documents())
    refresh_warehouse(warehouse)
    return warehouse


def _read_gold_tables(
    warehouse: Warehouse, tables: Sequence[GoldTable]
) -> changes.GoldDataFrames:
    return {table: warehouse.table(table.spec).read() for table in tables}


def _row_counts(warehouse: Warehouse, gold_dfs: changes.GoldDataFrames) -> DataFrame:
    dfs_by_name = {table.name: df for table, df in gold_dfs.items()}
    return changes.row_counts(
        {BRONZE.name: warehouse.table(BRONZE).read(), **dfs_by_name}
    )
