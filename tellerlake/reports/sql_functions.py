"""Scalar UDFs for SQL users. They are defined in SQL, so Spark inlines them into the query."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tellerlake.functions.conversions import convert
from tellerlake.functions.rules import CustomerPolicy, first_matching_label, is_allowed
from tellerlake.operators.aggregates import summarize, union_labeled
from tellerlake.operators.parsing import with_envelope
from tellerlake.schema.fields import INTEGER
from tellerlake.schema.star import DIM_CUSTOMER, DIM_DATE
from tellerlake.schema.tables import BRONZE
from tellerlake.sources.warehouse import Warehouse


def publish_functions(warehouse: Warehouse, policy: CustomerPolicy) -> None:
    """Create or replace three SQL UDFs in the warehouse's database, using its name prefix.

    - `prominent_index(credit_score, risk_rating)`: the label of the first matching rule.
    - `three_sub_index_criteria(income_tier, credit_tier, kyc_status)`: whether these are allowed.
    - `get_int(variant)`: a JSON value converted to an integer by silver's rules; null if invalid.
    """
    warehouse.create_database()
    definitions = {
        "prominent_index": (
            "credit_score bigint, risk_rating string",
            first_matching_label(policy.rules),
        ),
        "three_sub_index_criteria": (
            "income_tier string, credit_tier string, kyc_status string",
            is_allowed(policy.allowed),
        ),
        "get_int": ("json variant", convert("CAST(json AS string)", INTEGER)),
    }
    for name, (parameters, body) in definitions.items():
        signature = f"{warehouse.sql_name(name)}({parameters})"
        warehouse.spark.sql(f"CREATE OR REPLACE FUNCTION {signature} RETURN {body}")


def probe_calendar_and_functions(
    warehouse: Warehouse, policy: CustomerPolicy
) -> DataFrame:
    """Query the published date dimension and UDFs by catalog name and count rows per result."""
    dates, customers, bronze = (
        warehouse.spark.table(warehouse.sql_name(table.name))
        for table in (DIM_DATE, DIM_CUSTOMER, BRONZE)
    )
    tiers = {
        "income_tier": policy.income_tiers.of("annual_income"),
        "credit_tier": policy.credit_tiers.of("credit_score"),
    }
    udf_inputs = {
        "prominent_index": (customers, "credit_score, risk_rating"),
        "three_sub_index_criteria": (
            customers.withColumns(tiers),
            "income_tier, credit_tier, kyc_status",
        ),
        "get_int": (with_envelope(bronze, "json_data"), "envelope.record_count"),
    }
    results = {DIM_DATE.name: dates.selectExpr("year || '-Q' || quarter AS result")}
    for name, (df, arguments) in udf_inputs.items():
        call_expr = f"{warehouse.sql_name(name)}({arguments})"
        results[name] = df.selectExpr(f"string({call_expr}) AS result")
    group_cols = ["object_name", "result"]
    return summarize(
        union_labeled("object_name", results), group_cols, row_count="count(*)"
    )
