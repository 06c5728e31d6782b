"""Data quality checks for duplicate business keys and orphaned fact rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tellerlake.operators.aggregates import summarize, union_labeled
from tellerlake.operators.joins import salted_join
from tellerlake.schema.fields import Entity
from tellerlake.schema.star import FACTS, Star
from tellerlake.schema.tables import snapshot_spec


def find_duplicate_keys(snapshots: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return the business keys that appear in more than one row, including null keys.

    `dup_count > versions` indicates exact duplicates. `versions > extract_times` indicates that
    a single extract contained the key more than once.
    """
    keys_by_table = {
        snapshot_spec(entity).name: df.selectExpr(
            f"{entity.id} AS business_id", "record_id", "index_record_ts"
        )
        for entity, df in snapshots.items()
    }
    # Each record belongs to exactly one extract, so per-extract distinct counts can be summed.
    per_extract = summarize(
        union_labeled("table_name", keys_by_table),
        ["table_name", "business_id", "index_record_ts"],
        copies="count(*)",
        records="count(DISTINCT record_id)",
    )
    counts = summarize(
        per_extract,
        ["table_name", "business_id"],
        dup_count="sum(copies)",
        versions="sum(records)",
        extract_times="count(*)",
    )
    return counts.filter("dup_count > 1")


def find_orphans(df: DataFrame, customers: DataFrame, id_column: str) -> DataFrame:
    """Return the rows whose `customer_id` is null or has no match in `customers`."""
    return salted_join(
        df, customers.select("customer_id"), ["customer_id"], "left_anti", id_column
    )


def find_orphan_facts(star: Star) -> DataFrame:
    """Return the accounts, transactions and loans with no matching customer, and the reason."""
    keys_by_table = {
        fact.name: star.table(fact).selectExpr(
            f"{fact.key} AS business_id", "customer_id"
        )
        for fact in FACTS
    }
    return find_orphans(
        union_labeled("table_name", keys_by_table), star.customers, "business_id"
    ).selectExpr(
        "table_name",
        "business_id",
        "customer_id",
        "if(customer_id IS NULL, 'null_customer', 'unknown_customer') AS reason",
    )
