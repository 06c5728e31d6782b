"""Flatten bronze documents into typed rows, one array at a time.

Each document is exploded into customers, represented as nested structs of strings. Arrays are then
exploded separately to avoid a Cartesian product of sibling arrays, and values are cast last.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from itertools import pairwise

from pyspark.sql import DataFrame

from tellerlake.functions.conversions import convert, convert_or_fail
from tellerlake.operators.parsing import with_envelope
from tellerlake.schema.declaration import struct_type
from tellerlake.schema.fields import CUSTOMER, Entity, Field


def explode_customers(
    documents_df: DataFrame,
    columns: Collection[str] | None = None,
    keep_empty: bool = False,
    spread: bool = False,
    check_keys: bool = True,
) -> DataFrame:
    """Explode each document's `customers` array into one row per raw `customer` struct.

    Rows also include `document_id`, `customer_pos`, `bank_name` and the document's audit columns.

    Args:
        documents_df: bronze rows.
        columns: the silver columns needed downstream, or None for all. Spark cannot prune nested
            fields inside a JSON cast automatically.
        keep_empty: emit one row with a null `customer` for a document without customers.
        spread: repartition the customers across all cores immediately after the explode.
        check_keys: check for duplicate JSON keys. Loaded documents have already passed this check.
    """
    customers_df = with_envelope(documents_df, "json_data", check_keys).selectExpr(
        "id AS document_id",
        "* EXCEPT (id, json_data, is_json, envelope)",
        "try_cast(envelope.bank AS string) AS bank_name",
        f"envelope.{CUSTOMER.array}",
    )
    # An inner explode would make Spark add a filter on the array and reparse the JSON to apply it.
    customers_df = customers_df.selectExpr(
        f"* EXCEPT ({CUSTOMER.array})",
        f"posexplode_outer({CUSTOMER.array}) AS ({CUSTOMER.position}, {CUSTOMER.name})",
    )
    if not keep_empty:
        customers_df = customers_df.filter(f"{CUSTOMER.position} IS NOT NULL")
    if spread:
        num_cores = documents_df.sparkSession.sparkContext.defaultParallelism
        customers_df = customers_df.repartition(
            num_cores, "document_id", CUSTOMER.position
        )
    cast_expr = f"try_cast({CUSTOMER.name} AS {_element_schema(CUSTOMER, columns)}) AS {CUSTOMER.name}"
    return customers_df.selectExpr(f"* EXCEPT ({CUSTOMER.name})", cast_expr)


def explode_entity(
    customers_df: DataFrame, entity: Entity, parent_cols: Collection[str] = ()
) -> DataFrame:
    """Explode nested arrays into one row per entity element, as a raw struct named after the entity.

    Each parent struct is dropped as its array is exploded, except for the columns in `parent_cols`.
    """
    df = customers_df
    for parent, child in pairwise(entity.nesting):
        df = df.selectExpr(
            "*", *typed_column_exprs(parent, parent.select(parent_cols))
        ).selectExpr(
            f"* EXCEPT ({parent.name})",
            f"posexplode({parent.name}.{child.array}) AS ({child.position}, {child.name})",
        )
    return df


def raw_field_expr(entity: Entity, field: Field) -> str:
    """Return the SQL expression for a field's raw string value in the entity's struct."""
    return ".".join([entity.name, *(f"`{key}`" for key in field.keys)])


def typed_column_exprs(
    entity: Entity, fields: Iterable[Field], strict: bool = False
) -> list[str]:
    """Build SQL expressions that cast `fields`. Invalid values become null, or fail if `strict`."""
    exprs = []
    for field in fields:
        raw_expr = raw_field_expr(entity, field)
        if strict:
            exprs.append(
                f"{convert_or_fail(raw_expr, field.type, field.column)} AS {field.column}"
            )
        else:
            exprs.append(f"{convert(raw_expr, field.type)} AS {field.column}")
    return exprs


def _element_schema(entity: Entity, columns: Collection[str] | None) -> str | None:
    """Return the entity's element schema pruned to `columns`, or None if no fields remain."""
    fields: dict = {}
    for field in entity.select(columns):
        parent = fields
        for key in field.keys[:-1]:
            parent = parent.setdefault(key, {})
        parent[field.keys[-1]] = "string"
    for child in entity.children:
        if child_schema := _element_schema(child, columns):
            fields[child.array] = f"array<{child_schema}>"
    return _build_struct_type(fields) if fields else None


def _build_struct_type(fields: Mapping) -> str:
    types = {
        key: _build_struct_type(dtype) if isinstance(dtype, dict) else dtype
        for key, dtype in fields.items()
    }
    return struct_type(types)
