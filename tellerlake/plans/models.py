"""Jobs that train a model, save it with its evaluation metrics, and score all records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.models import tasks
from tellerlake.models.segments import segment_customers
from tellerlake.models.supervised import train_and_score
from tellerlake.plans.inputs import load_latest_customers, load_star
from tellerlake.sources.warehouse import Warehouse


def loan_default_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on historical loans and predict the probability that each loan is non-performing.

    Loans originated from July 2023 onward are held out as an out-of-time test of production use.
    """
    examples_df = tasks.loan_examples(load_star(spark, data_dir))
    return train_and_score(
        Warehouse.at(spark, output_dir), tasks.LOAN_DEFAULT, examples_df
    )


def fraud_flag_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on historical fraud flags and score transactions to prioritize them for review.

    Transactions from 2024 onward are held out as an out-of-time test of production use.
    """
    examples_df = tasks.fraud_examples(load_star(spark, data_dir))
    return train_and_score(
        Warehouse.at(spark, output_dir), tasks.FRAUD_FLAG, examples_df
    )


def churn_score_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the source system's churn score from customer behaviour to impute missing scores."""
    examples_df = tasks.churn_examples(load_latest_customers(spark, data_dir))
    return train_and_score(
        Warehouse.at(spark, output_dir), tasks.CHURN_SCORE, examples_df
    )


def customer_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into six segments by age, credit score, income, deposits and debt."""
    return segment_customers(
        Warehouse.at(spark, output_dir), load_star(spark, data_dir).customers
    )
