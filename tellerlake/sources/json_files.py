"""Parse JSON extracts from landed files and classify documents as accepted or rejected.

Strict JSON is processed entirely in the JVM, regardless of the format options. Only gzip files,
JSON that needs repair and top-level arrays are sent to Python UDFs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tellerlake.operators.parsing import with_envelope
from tellerlake.schema.tables import FILE_KEY
from tellerlake.sources.json_repair import gunzip, strict_texts

# Reject reason codes for files, lines and documents.
BAD_ARCHIVE = "bad_archive"
INVALID_UTF8 = "invalid_utf8"
MALFORMED = "malformed"
NO_CUSTOMERS = "no_customers"

_IS_GZIP = {"none": "false", "auto": "endswith(file_name, '.gz')", "gzip": "true"}
_IS_ARRAY = r"text RLIKE r'^\s*\['"


@dataclass(frozen=True)
class JsonFormat:
    """File layout and lenient parsing options for JSON documents.

    Attributes:
        compression: 'none', 'gzip', or 'auto' to decompress files whose name ends in '.gz'.
        lines: Parse each line as a separate value (JSON Lines).
        strip_outer_array: Treat each element of a top-level array as a document.
        strip_null_values: Recursively remove object fields whose value is null.
        allow_duplicate: Allow duplicate keys, keeping the last value.
        enable_octal: Parse integers with a leading zero as octal.
        ignore_utf8_errors: Replace each invalid byte sequence with U+FFFD.
    """

    compression: str = "none"
    lines: bool = False
    strip_outer_array: bool = False
    strip_null_values: bool = False
    allow_duplicate: bool = False
    enable_octal: bool = False
    ignore_utf8_errors: bool = False

    def __post_init__(self) -> None:
        if self.compression not in _IS_GZIP:
            raise ValueError(f"compression must be one of {list(_IS_GZIP)}")


STRICT_JSON = JsonFormat()


def read_documents(
    files_df: DataFrame, json_format: JsonFormat = STRICT_JSON
) -> DataFrame:
    """Parse files into one row per document, with a placeholder row for files that have none.

    The output has `file_name`, `modified_at`, `file_md5`, `line_no` and `doc_pos`. Accepted
    documents have `json_data` and `record_count`. Rejected documents have `reject_reason` and
    their raw bytes in `content`.
    """
    df = files_df.selectExpr(
        *FILE_KEY, "md5(content) AS file_md5", "binary(content) AS content"
    )
    df = _decompress(df, json_format.compression)
    if json_format.lines:
        df = _split_lines(df)
    else:
        df = df.selectExpr("*", "bigint(NULL) AS line_no")
    decode_func = (
        "make_valid_utf8" if json_format.ignore_utf8_errors else "try_validate_utf8"
    )
    df = df.selectExpr("*", f"{decode_func}(string(content)) AS text")
    return _classify(_normalize_json(df, json_format))


def _apply_udf_where(
    func: Callable, return_type: pa.DataType, expr: str, condition: str
) -> Column:
    """Apply `func` to `expr` as a UDF where `condition` holds. Other rows pass and return null."""

    def apply(values: pa.Array) -> pa.Array:
        return pa.array(
            [None if x is None else func(x) for x in values.to_pylist()], return_type
        )

    return F.arrow_udf(apply, from_arrow_type(return_type))(
        F.expr(f"if({condition}, {expr}, NULL)")
    )


def _decompress(files_df: DataFrame, compression: str) -> DataFrame:
    """Decompress `content`. Corrupt archives get null content and keep their bytes in `damaged`."""
    if compression == "none":
        return files_df.selectExpr("*", "binary(NULL) AS damaged")
    is_gzip = _IS_GZIP[compression]
    decompressed = _apply_udf_where(gunzip, pa.binary(), "content", is_gzip)
    return files_df.withColumn("unpacked", decompressed).selectExpr(
        "* EXCEPT (content, unpacked)",
        f"if({is_gzip}, unpacked, content) AS content",
        f"if({is_gzip} AND unpacked IS NULL, content, NULL) AS damaged",
    )


def _split_lines(files_df: DataFrame) -> DataFrame:
    """Split `content` into lines and repartition them across the cluster.

    Blank lines are dropped, except a blank first line, which is kept with null content.
    Latin-1 maps bytes to characters one to one, so an invalid byte affects only its own line.
    """
    lines = r"posexplode_outer(split(decode(content, 'ISO-8859-1'), '\r?\n')) AS (index, line)"
    return (
        files_df.selectExpr("* EXCEPT (content)", lines)
        .selectExpr(
            "* EXCEPT (index, line)",
            "index + 1L AS line_no",
            "if(trim(line) = '', NULL, encode(line, 'ISO-8859-1')) AS content",
        )
        .where("content IS NOT NULL OR coalesce(line_no, 1) = 1")
        .repartition(*FILE_KEY, "line_no")
    )


def _normalize_json(df: DataFrame, json_format: JsonFormat) -> DataFrame:
    """Repair `text` where needed and explode top-level arrays into rows indexed by `doc_pos`.

    Text that cannot be repaired becomes an empty string, which is later rejected as malformed.
    """
    repair_rules = {
        "NOT is_json": json_format.allow_duplicate or json_format.enable_octal,
        r"text RLIKE r':\s*null'": json_format.strip_null_values,
        _IS_ARRAY: json_format.strip_outer_array,
    }
    if not any(repair_rules.values()):
        return df.selectExpr("*", "0 AS doc_pos")
    needs_repair = " OR ".join(
        condition for condition, enabled in repair_rules.items() if enabled
    )
    repair = partial(
        strict_texts,
        allow_duplicate=json_format.allow_duplicate,
        strip_nulls=json_format.strip_null_values,
        octal=json_format.enable_octal,
        split_array=json_format.strip_outer_array,
    )
    is_split = f"{json_format.strip_outer_array} AND {_IS_ARRAY} AND texts IS NOT NULL"
    return (
        with_envelope(df, "text")
        .selectExpr(*df.columns, f"{needs_repair} AS is_odd")
        .withColumn(
            "texts", _apply_udf_where(repair, pa.list_(pa.string()), "text", "is_odd")
        )
        .withColumn("content", F.expr(f"if({is_split}, NULL, content)"))
        .selectExpr(
            "* EXCEPT (text, texts, is_odd)",
            "posexplode_outer(if(is_odd, nvl(texts, array('')), array(text))) AS (doc_pos, text)",
        )
        .withColumn("content", F.expr("coalesce(content, binary(text))"))
    )


def _classify(df: DataFrame) -> DataFrame:
    reject_reason = f"""CASE
        WHEN damaged IS NOT NULL THEN '{BAD_ARCHIVE}'
        WHEN content IS NULL THEN NULL
        WHEN text IS NULL THEN '{INVALID_UTF8}'
        WHEN NOT is_json THEN '{MALFORMED}'
        WHEN envelope.customers IS NULL THEN '{NO_CUSTOMERS}'
    END"""
    return with_envelope(df, "text").selectExpr(
        *FILE_KEY,
        "file_md5",
        "line_no",
        "doc_pos",
        "if(envelope.customers IS NULL, NULL, text) AS json_data",
        "bigint(array_size(envelope.customers)) AS record_count",
        f"{reject_reason} AS reject_reason",
        "if(envelope.customers IS NULL, coalesce(content, damaged), NULL) AS content",
    )
