"""Parse delimited text files line by line against a declared schema.

Spark's CSV reader does not expose line numbers, supports only one null marker, and cannot
distinguish a quoted "NULL" from an unquoted one. Lines are therefore tokenized with a regular
expression, which also prevents an unmatched quote from consuming the next line.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.conversions import convert, to_utc_timestamp_ntz
from tellerlake.schema.fields import DATE, TEXT, TIMESTAMP
from tellerlake.schema.tables import FILE_KEY

# Reject reason codes for lines.
COLUMN_COUNT = "column_count"
BAD_VALUE = "bad_value"


@dataclass(frozen=True)
class CsvFormat:
    """Parsing options for a delimited file.

    Attributes:
        record_delimiter: Line terminator. Defaults to LF or CRLF.
        quote: Character that may enclose a field. Double it inside the field for a literal quote.
        escape: Escape character for quoted fields.
        escape_unenclosed: Escape character for unquoted fields.
        trim: Strip spaces around a field, preserving those inside quotes.
        null_words: Unquoted values that are parsed as null.
        check_column_count: Reject lines with too many or too few fields. If false, extra fields
            are dropped and missing fields are null.
    """

    field_delimiter: str = ","
    record_delimiter: str | None = None
    header_lines: int = 0
    quote: str | None = '"'
    escape: str | None = None
    escape_unenclosed: str | None = None
    trim: bool = False
    null_words: tuple[str, ...] = ("",)
    check_column_count: bool = True
    date_format: str = "yyyy-MM-dd"
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss"

    def __post_init__(self) -> None:
        if not self.field_delimiter:
            raise ValueError("the field delimiter must not be empty")
        if any(
            len(char or "") > 1
            for char in (self.quote, self.escape, self.escape_unenclosed)
        ):
            raise ValueError("the quote and the escapes must be single characters")


def read_delimited(
    files_df: DataFrame, schema: Mapping[str, str], csv_format: CsvFormat
) -> DataFrame:
    """Parse files into one row per line, skipping headers and empty lines.

    The output has `file_name`, `modified_at`, `line_no` (1-based), the columns in `schema` and
    `reject_reason`. Rejected lines have null data columns and their raw text in `rejected_line`.
    """
    line = F.concat("line", F.lit(csv_format.field_delimiter))
    tokens = F.regexp_extract_all(line, F.lit(_field_pattern(csv_format)))
    typed_columns = {
        name: _cast_field(f"get(_fields, {index})", data_type, csv_format)
        for index, (name, data_type) in enumerate(schema.items())
    }
    return (
        _split_lines(files_df, csv_format)
        .withColumn(
            "_fields",
            F.transform(tokens, lambda field: _unquote_field(field, csv_format)),
        )
        .withColumns(typed_columns)
        .withColumn("reject_reason", _reject_reason(schema, csv_format))
        .selectExpr(
            *FILE_KEY,
            "line_no",
            *(f"if(reject_reason IS NULL, {name}, NULL) AS {name}" for name in schema),
            "reject_reason",
            "if(reject_reason IS NULL, NULL, line) AS rejected_line",
        )
    )


def _split_lines(files_df: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Split files into numbered lines and repartition to avoid skew from large files."""
    line_end = (
        re.escape(csv_format.record_delimiter)
        if csv_format.record_delimiter
        else r"\r?\n"
    )
    lines = F.posexplode(F.split(F.expr("string(content)"), line_end)).alias(
        "index", "line"
    )
    return (
        files_df.select(*FILE_KEY, lines)
        .filter(f"index >= {csv_format.header_lines:d} AND line != ''")
        .selectExpr(*FILE_KEY, "index + 1L AS line_no", "line")
        .repartition(*FILE_KEY, "line_no")
    )


def _escape_alternative_pattern(escape: str | None) -> str:
    return f"{re.escape(escape)}.|" if escape else ""


def _quoted_field_pattern(csv_format: CsvFormat) -> str:
    quote = re.escape(csv_format.quote)
    padding = " *" if csv_format.trim else ""
    escaped = (
        _escape_alternative_pattern(csv_format.escape)
        if csv_format.escape != csv_format.quote
        else ""
    )
    return f"{padding}{quote}((?:{escaped}[^{quote}]|{quote}{quote})*+){quote}{padding}"


def _field_pattern(csv_format: CsvFormat) -> str:
    """Build a regex that captures one field and consumes its trailing delimiter."""
    delimiter = re.escape(csv_format.field_delimiter)
    unquoted = f"(?:{_escape_alternative_pattern(csv_format.escape_unenclosed)}(?!{delimiter}).)*+"
    field = (
        f"{_quoted_field_pattern(csv_format)}|{unquoted}"
        if csv_format.quote
        else unquoted
    )
    return rf"(?s)\G({field}){delimiter}"


def _unquote_field(field: Column, csv_format: CsvFormat) -> Column:
    """Strip quotes, escapes and padding from a field, mapping unquoted null markers to null."""
    raw_value = F.trim(field) if csv_format.trim else field
    unquoted_value = F.when(
        ~raw_value.isin(*csv_format.null_words),
        _unescape(raw_value, csv_format.escape_unenclosed),
    )
    if not csv_format.quote:
        return unquoted_value
    quoted_pattern = rf"(?s)\A{_quoted_field_pattern(csv_format)}\z"
    escapes = csv_format.quote + (csv_format.escape or "")
    quoted_value = _unescape(F.regexp_extract(field, quoted_pattern, 1), escapes)
    return F.when(field.rlike(quoted_pattern), quoted_value).otherwise(unquoted_value)


def _unescape(text: Column, escapes: str | None) -> Column:
    return (
        F.regexp_replace(text, f"(?s)[{re.escape(escapes)}](.)", "$1")
        if escapes
        else text
    )


def _cast_field(expr: str, to_type: str, csv_format: CsvFormat) -> Column:
    if to_type == DATE:
        return F.try_to_date(F.expr(expr), csv_format.date_format)
    if to_type == TIMESTAMP:
        # Parse as UTC so timestamps in the session time zone's DST gap are not shifted.
        pattern = F.lit(f"{csv_format.timestamp_format} X")
        return to_utc_timestamp_ntz(
            F.try_to_timestamp(F.expr(f"concat({expr}, ' Z')"), pattern)
        )
    return F.expr(convert(expr, to_type))


def _reject_reason(schema: Mapping[str, str], csv_format: CsvFormat) -> Column:
    has_bad_count = (
        f"size(_fields) != {len(schema)}" if csv_format.check_column_count else "false"
    )
    cast_failures = [
        f"get(_fields, {index}) IS NOT NULL AND {name} IS NULL"
        for index, (name, data_type) in enumerate(schema.items())
        if data_type != TEXT
    ]
    has_bad_value = " OR ".join(cast_failures) or "false"
    return F.expr(
        f"CASE WHEN {has_bad_count} THEN '{COLUMN_COUNT}' WHEN {has_bad_value} THEN '{BAD_VALUE}' END"
    )
