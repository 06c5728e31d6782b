"""SQL expression builders for aggregates that have no single Spark built-in.

A `weight` is the number of rows that each input row represents.
"""

from __future__ import annotations

MILLION = 1_000_000
BILLION = 1_000_000_000

_BASE = 10**15
_FIXED_POINT_SCALE = 10**10


def weighted_mean(value: str, weight: str) -> str:
    """Return SQL for the weighted mean of non-null values, which is null if there are none."""
    return f"try_divide(sum({value} * {weight}), sum({weight}) FILTER (WHERE {value} IS NOT NULL))"


def count_where(condition: str, weight: str = "1") -> str:
    """Return SQL counting rows that match `condition`. Unlike `count_if`, empty input gives null."""
    return f"sum(if({condition}, {weight}, 0))"


def rounded_total(value: str, unit: int, places: int, weight: str = "1") -> str:
    """Return SQL for the sum divided by `unit` (a power of ten), rounded once, half away from zero."""
    return _rounded_quotient(value, weight, "1", unit, places)


def rounded_mean(value: str, places: int) -> str:
    """Return SQL for the mean, rounded once, half away from zero."""
    return _rounded_quotient(value, "1", f"nullif(count({value}), 0)", 1, places)


def _rounded_quotient(
    value: str, weight: str, count: str, unit: int, places: int
) -> str:
    """Return SQL for sum(value * weight) / count / unit using integer long division.

    Spark's decimal multiplication and division round implicitly, which could turn a value just
    below a rounding tie into a tie. To avoid this, each value is split into two base-1e15 digits:
    the low one as an integer in units of 1e-10, the high one as an integer-valued double. This
    supports any finite value.
    """
    low_digit = f"CAST({value} % {_BASE} AS decimal(25, 10)) * {_FIXED_POINT_SCALE}BD"
    low_sum = f"sum(CAST({low_digit} AS decimal(25, 0)) * bigint({weight}))"
    high_sum = f"sum(rint(({value} - {value} % {_BASE}) / {_BASE}) * {weight})"
    high_quotient = f"(({high_sum} - {high_sum} % {count}) / {count})"
    remainder = (
        f"({low_sum} + bigint({high_sum} % {count}) * {_BASE * _FIXED_POINT_SCALE}BD)"
    )

    divisor = f"({count} * {unit * _FIXED_POINT_SCALE // 10**places}BD)"
    sign = f"if(sum(double({value}) * {weight}) < 0, -1, 1)"
    dividend = f"(2 * {sign} * {remainder} + {divisor})"
    low_quotient = f"{sign} * double(({dividend} - pmod({dividend}, 2 * {divisor})) / (2 * {divisor}))"
    return f"({high_quotient} * {_BASE * 10**places // unit}D + {low_quotient}) / {10**places}"
