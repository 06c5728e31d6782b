"""Audits of bronze documents that detect data silver would silently drop or misparse."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame

from tellerlake.functions.conversions import convert
from tellerlake.legacy.wide import DOCUMENT_ORDER, FILE_TIME
from tellerlake.operators.aggregates import summarize, union_all
from tellerlake.operators.joins import salted_join
from tellerlake.operators.parsing import (
    IGNORED,
    repartition_if_few_splits,
    with_envelope,
)
from tellerlake.operators.ranking import latest_per_key
from tellerlake.operators.unnest import (
    explode_customers,
    explode_entity,
    raw_field_expr,
)
from tellerlake.schema.fields import (
    COLUMN_TYPES,
    CUSTOMER,
    DATE,
    ENTITIES,
    INTEGER,
    TEXT,
    Entity,
)
from tellerlake.sources.scratch import staged, stash

_NON_STRING_COLUMNS = frozenset(
    name for name, type_ in COLUMN_TYPES.items() if type_ != TEXT
)


def check_headers(bronze_df: DataFrame) -> DataFrame:
    """Check that each header has an extract date, a schema version and a correct customer count."""
    headers_df = with_envelope(
        repartition_if_few_splits(bronze_df), "json_data"
    ).selectExpr(
        "id",
        f"{convert('string(envelope.extract_date)', DATE)} AS extract_date",
        "string(envelope.schema_version) AS schema_version",
        f"{convert('string(envelope.record_count)', INTEGER)} AS claimed_count",
        "bigint(array_size(envelope.customers)) AS found_count",
    )
    has_required_fields = "extract_date IS NOT NULL AND schema_version IS NOT NULL"
    counts_match = "(claimed_count = found_count) IS TRUE"
    return headers_df.selectExpr(
        "*", f"{has_required_fields} AND {counts_match} AS passed"
    )


def count_cast_failures(bronze_df: DataFrame) -> DataFrame:
    """Count records, missing values and failed casts for each non-string silver column."""
    customers_df = explode_customers(
        repartition_if_few_splits(bronze_df), _NON_STRING_COLUMNS
    )
    with staged(customers_df.select(CUSTOMER.name)) as parsed_df:
        return stash(
            union_all(
                _count_entity_cast_failures(parsed_df, entity) for entity in ENTITIES
            )
        )


def _count_entity_cast_failures(customers_df: DataFrame, entity: Entity) -> DataFrame:
    count_exprs = []
    for field in entity.select(_NON_STRING_COLUMNS):
        raw_expr = raw_field_expr(entity, field)
        count_exprs.append(
            f"struct('{field.column}' AS column_name, count(*) AS elements,"
            f" count(*) - count({raw_expr}) AS missing,"
            f" count({raw_expr}) - count({convert(raw_expr, field.type)}) AS failed)"
        )
    counts_df = summarize(
        explode_entity(customers_df, entity), tallies=f"array({', '.join(count_exprs)})"
    )
    return counts_df.selectExpr("inline(tallies)")


def audit_deduplication(bronze_df: DataFrame) -> DataFrame:
    """Classify each document as 'kept', 'duplicate' or 'lost' when deduplicating by file timestamp.

    Payloads are compared by SHA-256 hash, so they are read once and never shuffled.
    """
    output_columns = ["id", FILE_TIME, "_stg_file_name", "record_count"]
    digests_df = stash(
        bronze_df.selectExpr(
            *output_columns, "_stg_file_load_ts", "sha2(json_data, 256) AS digest"
        )
    )
    latest_df = latest_per_key(
        digests_df, [FILE_TIME], [*DOCUMENT_ORDER, "id"]
    ).selectExpr(FILE_TIME, "id AS kept_id", "digest AS kept_digest")
    outcome_expr = """CASE WHEN id = kept_id THEN 'kept'
                      WHEN digest = kept_digest THEN 'duplicate' ELSE 'lost' END"""
    comparison_df = salted_join(digests_df, latest_df, [FILE_TIME], "inner", "id")
    return comparison_df.selectExpr(
        *output_columns, "kept_id", f"{outcome_expr} AS outcome"
    )


def detect_schema_drift(bronze_df: DataFrame) -> DataFrame:
    """Report customer fields not mapped to a silver column, and when each was first and last seen."""
    keys_by_path = _known_customer_keys()
    # Cast objects to maps nested to the depth of the known schema, to expose all their keys.
    customer_type = IGNORED
    for _ in range(1 + max(map(len, keys_by_path))):
        customer_type = f"map<string, {customer_type}>"
    unknown_paths_sql = ", ".join(
        _unknown_paths_expr(path, keys) for path, keys in keys_by_path.items()
    )
    distinct_paths_expr = (
        f"array_distinct(flatten(array_compact(array({unknown_paths_sql}))))"
    )
    unknown_paths_df = (
        with_envelope(repartition_if_few_splits(bronze_df), "json_data")
        .selectExpr("id", FILE_TIME, "explode_outer(envelope.customers) AS customer")
        .selectExpr(
            "id", FILE_TIME, f"try_cast(customer AS {customer_type}) AS customer"
        )
        .selectExpr("id", FILE_TIME, f"explode({distinct_paths_expr}) AS path")
    )
    return summarize(
        unknown_paths_df,
        ["path"],
        occurrences="count(*)",
        documents="count(DISTINCT id)",
        first_seen=f"min({FILE_TIME})",
        last_seen=f"max({FILE_TIME})",
    )


def _unknown_paths_expr(path: tuple[str, ...], known_keys: set[str]) -> str:
    """Build SQL for the dotted paths of unknown keys at `path` (null if the object is missing)."""
    object_expr = "customer" + "".join(f"['{key}']" for key in path)
    known_keys_sql = ", ".join(f"'{key}'" for key in sorted(known_keys))
    prefix = "".join(f"{key}." for key in path)
    return f"transform(array_except(map_keys({object_expr}), array({known_keys_sql})), key -> '{prefix}' || key)"


def _known_customer_keys() -> dict[tuple[str, ...], set[str]]:
    """Return the keys that silver reads from a customer and its nested objects, by object path."""
    keys_by_path = defaultdict(set, {(): {child.array for child in CUSTOMER.children}})
    for field in CUSTOMER.fields:
        for depth, key in enumerate(field.keys):
            keys_by_path[tuple(field.keys[:depth])].add(key)
    return keys_by_path
