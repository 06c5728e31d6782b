"""Bin numeric values into fixed-width buckets and named tiers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket(value: str, width: int) -> Column:
    """Round `value` down to a multiple of `width` using exact integer arithmetic."""
    if width < 1:
        raise ValueError(f"a bucket must be at least 1 wide, not {width}")
    return F.expr(f"try_subtract(floor({value}), pmod(floor({value}), {width:d}))")


def bucket_label(lower_bound: str, width: int) -> Column:
    """Return a range label such as '600-649', or null for the null bucket."""
    return F.expr(f"concat({lower_bound}, '-', try_add({lower_bound}, {width - 1:d}))")


@dataclass(frozen=True)
class Tiers:
    """Named ranges: `below` maps each tier to its exclusive upper bound; `top` is unbounded."""

    below: Mapping[str, float]
    top: str

    def of(self, column: str) -> Column:
        """Return the tier name for each value, or null if the value is null."""
        value = F.col(column)
        tier = F.when(value.isNull(), None)
        for name in sorted(self.below, key=self.below.get):
            tier = tier.when(value < self.below[name], name)
        return tier.otherwise(self.top)


CREDIT_TIERS = Tiers({"Poor": 580, "Fair": 670, "Good": 740}, top="Excellent")
INCOME_TIERS = Tiers({"Low": 50_000, "Middle": 120_000}, top="High")
AML_BANDS = Tiers({"0-25": 25, "25-50": 50, "50-75": 75}, top="75-100")
