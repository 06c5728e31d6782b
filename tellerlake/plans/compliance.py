"""Jobs for anti-money laundering (AML) review, due diligence and audits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tellerlake.models.anomalies import rank_anomalies
from tellerlake.plans.inputs import load_latest_customers, load_star
from tellerlake.reports import compliance, history, identity, laundering
from tellerlake.schema.fields import CUSTOMER
from tellerlake.sources.inputs import MONITORED_TRANSACTIONS, Inputs
from tellerlake.sources.warehouse import Warehouse


def aml_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, deposits and loans by AML score band."""
    return compliance.aml_exposure(load_star(spark, data_dir))


def compliance_flags(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 12, 31),
    aml_threshold: float = 75,
) -> DataFrame:
    """Return customers to review for a high AML score or a flagged or expired KYC check."""
    return compliance.compliance_flags(load_star(spark, data_dir), as_of, aml_threshold)


def transaction_velocity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions that are a customer's third or later within 24 hours.

    High velocity can indicate structuring: splitting a large sum to avoid detection.
    """
    return compliance.velocity_flags(load_star(spark, data_dir))


def customer_risk_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's risk rating and compliance statuses.

    The validity periods support point-in-time lookups for audits.
    """
    history_df = history.risk_history(Inputs(spark, data_dir).snapshots(CUSTOMER))
    return Warehouse.at(spark, output_dir).save("customer_risk_history", history_df)


def customer_identity_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write clusters of customer ids linked by a shared email, phone or tax number.

    One person can have an id in each source system. Each cluster is identified by its smallest id.
    """
    clusters_df = identity.identity_clusters(load_latest_customers(spark, data_dir))
    return Warehouse.at(spark, output_dir).save(
        "customer_identity_clusters", clusters_df
    )


def pep_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers linked to a politically exposed person (PEP), with their distance in hops.

    A link is a shared email, phone or tax number. Paths of any length are included.
    """
    return identity.pep_link_distance(load_latest_customers(spark, data_dir))


def aml_anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by how anomalous their transactions are within their segment.

    Analysts can use the rank to prioritize reviews and `main_signal` to see what to investigate.
    """
    return rank_anomalies(load_star(spark, data_dir))


def laundering_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers for structured deposits, pass-through activity or cross-border transfer bursts.

    Each alert includes the pattern, dates and amount as a starting point for investigation.
    """
    return laundering.laundering_alerts(
        Inputs(spark, data_dir).read(MONITORED_TRANSACTIONS)
    )
