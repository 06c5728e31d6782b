"""Strict JSON parsing with Spark's built-in parser."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from tellerlake.schema.declaration import struct_type

_END_MARK = f"end_{uuid4().hex}"

# Casting a JSON value to this type is free, which is useful for counting elements or listing keys.
IGNORED = "struct<>"

# Top-level extract fields. Each customer is a separate variant, as variants are capped at 128 MiB.
_ENVELOPE = {
    "bank": "variant",
    "extract_date": "variant",
    "schema_version": "variant",
    "record_count": "variant",
    "customers": "array<variant>",
}
_STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def with_envelope(df: DataFrame, json_col: str, check_keys: bool = True) -> DataFrame:
    """Parse `json_col` into an `envelope` struct holding the extract's known fields as variants.

    Keys are case-sensitive. Missing fields are null, as is `customers` if it is not an array. The
    added `is_json` column is true if the text is exactly one JSON value with no duplicate keys in
    any object; when it is false, `envelope` is null. Disable `check_keys` for input known to have
    no duplicate keys to save up to three passes per document.

    Spark stops reading after the first value and would silently drop a second document. The text
    is therefore parsed as the first element of an array whose second must hold a random sentinel.
    """
    element_type = struct_type({**_ENVELOPE, _END_MARK: "int"})
    wrapped_json = (
        f"""concat('{{"{_END_MARK}":[', {json_col}, ',{{"{_END_MARK}":1}}]}}')"""
    )
    schema = f"{_END_MARK} array<{element_type}>, _corrupt_record string"
    parse_expr = f"from_json({wrapped_json}, '{schema}', {_STRICT})"
    matches_schema = f"_parts._corrupt_record IS NULL AND get(_parts.{_END_MARK}, 1).{_END_MARK} <=> 1"
    # On a schema mismatch, reparse the whole document to check whether it is still valid JSON.
    fallback_expr = f"try_variant_get(try_parse_json({wrapped_json}), '$.{_END_MARK}', 'array<{element_type}>')"
    keys_are_unique = _keys_are_unique(json_col) if check_keys else "true"
    values_expr = f"if({matches_schema}, if({keys_are_unique}, _parts.{_END_MARK}, NULL), {fallback_expr})"
    is_json = f"get(_values, 1).{_END_MARK} <=> 1"
    return (
        df.selectExpr(
            "*", f"{parse_expr} AS _parts", f"json_object_keys({json_col}) AS _keys"
        )
        .selectExpr("* EXCEPT (_parts, _keys)", f"{values_expr} AS _values")
        .selectExpr(
            "* EXCEPT (_values)",
            f"{is_json} AS is_json",
            f"if({is_json}, _values[0], NULL) AS envelope",
        )
    )


def _keys_are_unique(json_col: str) -> str:
    """Build a SQL uniqueness check for the top-level `_keys` and the keys inside unknown fields.

    Variant parsing already checks all other keys. When read as text, an object looks the same as a
    string containing one, so such strings are prefixed with the sentinel first.
    """
    known_keys = ", ".join(f"'{name}'" for name in _ENVELOPE)
    marked_json = (
        rf"""regexp_replace({json_col}, r'"(?=[{{\[]|\\u00[57][bB])', '"{_END_MARK}')"""
    )
    unknown_fields_valid = f"""forall(
        map_entries(from_json({marked_json}, 'map<string, string>')),
        member -> member.key IN ({known_keys}) OR nvl(left(member.value, 1), '') NOT IN ('{{', '[')
                  OR try_parse_json(member.value) IS NOT NULL)"""
    return f"""(_keys IS NULL OR size(_keys) = size(array_distinct(_keys))
                AND (forall(_keys, key -> key IN ({known_keys})) OR {unknown_fields_valid}))"""


def has_too_few_splits(df: DataFrame) -> bool:
    """Return whether a scan's input splits would occupy at most half of the cores.

    JSON compresses so well that a few splits can take minutes to parse. Large tables already have
    enough splits.
    """
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition bronze documents across all cores if the scan has too few input splits."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores, "id") if has_too_few_splits(df) else df
