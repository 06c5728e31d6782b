"""Safely render caller-supplied or data-derived values as SQL literals."""

from __future__ import annotations

from datetime import datetime


def text_literal(value: str) -> str:
    """Render a string as SQL, hex-encoding all but plain words so no setting can reinterpret it."""
    is_alphanumeric = value.replace(" ", "").isalnum()
    return f"'{value}'" if is_alphanumeric else f"string(X'{value.encode().hex()}')"


def timestamp_literal(timestamp: datetime) -> str:
    """Render a naive datetime as SQL. `lit` would interpret it in the system time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"
