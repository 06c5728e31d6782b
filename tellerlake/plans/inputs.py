"""Shared helpers for loading job inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.layers.gold import current_snapshots, derive_star
from tellerlake.schema.declaration import TableSpec
from tellerlake.schema.fields import CUSTOMER
from tellerlake.schema.star import Star
from tellerlake.sources.inputs import LANDING_FILES, Inputs
from tellerlake.sources.landing import JSON_EXTRACTS, FileFilter, LandingTable


def load_star(spark: SparkSession, data_dir: str) -> Star:
    """Build the star schema from the snapshot tables in `data_dir`."""
    return derive_star(Inputs(spark, data_dir).snapshots)


def load_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest snapshot, including columns omitted from the dimension."""
    return current_snapshots(Inputs(spark, data_dir).snapshots(CUSTOMER), CUSTOMER)


def get_landing_table(
    spark: SparkSession,
    data_dir: str,
    file_filter: FileFilter = JSON_EXTRACTS,
    spec: TableSpec = LANDING_FILES,
) -> LandingTable:
    """Return a landing table in `data_dir`, restricted to the files matching `file_filter`."""
    return LandingTable(spark, Inputs(spark, data_dir).path(spec), file_filter, spec)
