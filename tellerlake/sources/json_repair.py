"""Gzip decompression and lenient-to-strict JSON conversion, which Spark has no built-ins for.

These run on executors, only for the values that need them. Numeric literals are preserved exactly.
"""

from __future__ import annotations

import gzip
import json
import re
import sys
import zlib

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRING_OR_OCTAL = r'("(?:[^"\\]|\\.)*+")|(?<![\w.])(?<![eE][+-])(0[0-7]+)(?![\w.])'


def gunzip(packed: bytes) -> bytes | None:
    """Decompress gzip data, returning None if the input is corrupt, truncated or empty."""
    try:
        return gzip.decompress(packed) if packed else None
    except (EOFError, OSError, zlib.error):
        return None


def strict_texts(
    text: str, allow_duplicate: bool, strip_nulls: bool, octal: bool, split_array: bool
) -> list[str] | None:
    """Convert `text` to a list of strict JSON documents, or None if it cannot be repaired.

    With `split_array`, each element of a top-level array becomes a separate document.
    """

    def build_object(pairs: list) -> dict:
        members = dict(pairs)
        if len(members) < len(pairs) and not allow_duplicate:
            raise ValueError("repeated key")
        return {
            key: item
            for key, item in members.items()
            if item is not None or not strip_nulls
        }

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is no JSON value")

    try:
        if octal:
            text = re.sub(
                _STRING_OR_OCTAL, lambda match: match[1] or str(int(match[2], 8)), text
            )
        value = json.loads(
            text,
            object_pairs_hook=build_object,
            parse_float=str.encode,
            parse_int=str.encode,
            parse_constant=reject_constant,
        )
        return list(
            map(
                _serialize_json,
                value if split_array and isinstance(value, list) else [value],
            )
        )
    except (ValueError, RecursionError):
        return None


def _serialize_json(value: object) -> str:
    """Serialize `value` like `json.dumps`, writing bytes verbatim as numeric literals."""
    if isinstance(value, dict):
        members = (
            f"{json.dumps(key)}:{_serialize_json(item)}" for key, item in value.items()
        )
        return f"{{{','.join(members)}}}"
    if isinstance(value, list):
        return f"[{','.join(map(_serialize_json, value))}]"
    return value.decode() if isinstance(value, bytes) else json.dumps(value)
