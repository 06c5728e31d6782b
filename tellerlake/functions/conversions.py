"""Cast raw strings from source files to typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerlake.schema.fields import DATE, BOOLEAN, INTEGER, DOUBLE, TEXT, TIMESTAMP

# Spark's casts alone would parse 'NaN' and '5d' as numbers, '2024' as a date and 'n' as false.
_DECIMAL_NUMBER = "^ *[+-]?([0-9]++[.]?[0-9]*+|[.][0-9]++)([eE][+-]?[0-9]{1,3})? *$"
_ISO_DATE_TIME = (
    "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    "([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)? ?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)


def convert(expr: str, to_type: str) -> str:
    """Return SQL that casts the string expression `expr`, yielding null for invalid values.

    Integers round half away from zero, and numbers that overflow the target type are invalid. Dates
    and timestamps must be ISO 8601; any offset is ignored.
    """
    if to_type == TEXT:
        return expr
    if to_type == BOOLEAN:
        return f"CASE lower({expr}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    value = f"try_cast({expr} AS decimal(38, 0))" if to_type == INTEGER else expr
    cast = f"try_cast({value} AS {to_type})"
    if to_type == DOUBLE:
        cast = f"if(abs({cast}) < double('inf'), {cast}, NULL)"
    if to_type in (INTEGER, DOUBLE):
        return f"if({expr} RLIKE '{_DECIMAL_NUMBER}', {cast}, NULL)"
    if to_type in (DATE, TIMESTAMP):
        return f"if({expr} RLIKE '{_ISO_DATE_TIME}', {cast}, NULL)"
    return cast


def convert_or_fail(expr: str, to_type: str, column: str) -> str:
    """Like `convert`, but an invalid value fails the job with an error naming its column."""
    if to_type == TEXT:
        return expr
    error_expr = (
        f"raise_error(concat('{column}: cannot convert \"', {expr}, '\" to {to_type}'))"
    )
    return f"if({expr} IS NULL, NULL, coalesce({convert(expr, to_type)}, {error_expr}))"


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC, regardless of the session time zone."""
    microsecond = F.expr("INTERVAL '0.000001' SECOND")
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + F.unix_micros(timestamp) * microsecond
    )
