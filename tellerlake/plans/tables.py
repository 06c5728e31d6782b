"""Jobs that each build and overwrite a single silver or gold table.

In silver, a failed cast produces null, or fails the job when `strict` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.layers import gold, silver
from tellerlake.plans.inputs import load_star
from tellerlake.schema import fields, star
from tellerlake.schema.tables import LINEAGE_COLUMNS, silver_spec
from tellerlake.sources.inputs import Inputs
from tellerlake.sources.warehouse import Warehouse


def silver_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Flatten bronze into one typed row per customer record."""
    return _write_silver(spark, data_dir, output_dir, fields.CUSTOMER, strict)


def silver_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Flatten bronze into one typed row per account record, with its product and balances."""
    return _write_silver(spark, data_dir, output_dir, fields.ACCOUNT, strict)


def silver_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Flatten bronze into one typed row per transaction record."""
    return _write_silver(spark, data_dir, output_dir, fields.TRANSACTION, strict)


def silver_loans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Flatten bronze into one typed row per loan record; objects in string fields remain JSON."""
    return _write_silver(spark, data_dir, output_dir, fields.LOAN, strict)


def silver_cards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Flatten bronze into one typed row per credit card record."""
    return _write_silver(spark, data_dir, output_dir, fields.CARD, strict)


def silver_beneficiaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Flatten bronze into one typed row per beneficiary of each account record."""
    return _write_silver(spark, data_dir, output_dir, fields.BENEFICIARY, strict)


def dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's latest profile. The stored table also has the region, for filtering."""
    return _write_gold(spark, data_dir, output_dir, star.DIM_CUSTOMER).drop(
        "primary_branch_region"
    )


def dim_branch_current(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest record for each branch, so that joins from fact tables never fan out."""
    return _write_gold(spark, data_dir, output_dir, star.DIM_BRANCH)


def dim_product_current(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per product with its latest name."""
    return _write_gold(spark, data_dir, output_dir, star.DIM_PRODUCT)


def fact_account_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest balances of each account, with its customer, branch and product."""
    return _write_gold(spark, data_dir, output_dir, star.FACT_ACCOUNT_BALANCES)


def fact_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each transaction."""
    return _write_gold(spark, data_dir, output_dir, star.FACT_TRANSACTIONS)


def fact_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest terms and repayment status of each loan."""
    return _write_gold(spark, data_dir, output_dir, star.FACT_LOANS)


def dim_branch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every distinct version of each branch's attributes.

    A branch whose staff count changed has multiple rows, as in the legacy warehouse. Join facts to
    `dim_branch_current` instead.
    """
    return _write_legacy_dimension(spark, data_dir, output_dir, star.DIM_BRANCH)


def dim_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every distinct version of each product's attributes.

    A renamed product has multiple rows, as in the legacy warehouse.
    """
    return _write_legacy_dimension(spark, data_dir, output_dir, star.DIM_PRODUCT)


def dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the date dimension covering the date range of the three fact tables."""
    calendar_df = gold.build_calendar(load_star(spark, data_dir))
    return Warehouse.at(spark, output_dir).save("dim_date", calendar_df)


def _write_silver(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    entity: fields.Entity,
    strict: bool,
) -> DataFrame:
    bronze_df = silver.without_reloads(Inputs(spark, data_dir).documents())
    target_table = Warehouse.at(spark, output_dir).table(silver_spec(entity))
    target_table.replace(silver.build_silver_rows(bronze_df, entity, strict))
    return target_table.read().drop(*LINEAGE_COLUMNS)


def _write_gold(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: star.GoldTable
) -> DataFrame:
    target_table = Warehouse.at(spark, output_dir).table(table.spec)
    target_table.replace(load_star(spark, data_dir).table(table))
    return target_table.read().drop("version")


def _write_legacy_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: star.GoldTable
) -> DataFrame:
    df = gold.get_distinct_dimension_rows(
        table, Inputs(spark, data_dir).snapshots(table.source)
    )
    return Warehouse.at(spark, output_dir, prefix="legacy_").save(table.name, df)
