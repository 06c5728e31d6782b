"""Configurable business rules, compiled to SQL for both DataFrames and published SQL functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from tellerlake.functions.bands import CREDIT_TIERS, INCOME_TIERS, Tiers
from tellerlake.functions.literals import text_literal


class LabelRule(NamedTuple):
    """A label for an inclusive score range and risk rating. A `rating` of None matches any."""

    lowest_score: int
    highest_score: int
    rating: str | None
    label: str


class Criteria(NamedTuple):
    """An allowed combination of income tier, credit tier and KYC status."""

    income_tier: str
    credit_tier: str
    kyc_status: str


LABEL_RULES = (
    LabelRule(750, 850, "Low", "Prime"),
    LabelRule(300, 850, "High", "Watch"),
    LabelRule(650, 850, None, "Standard"),
    LabelRule(300, 649, None, "Subprime"),
)

ALLOWED_CRITERIA = (
    Criteria("High", "Excellent", "Verified"),
    Criteria("High", "Good", "Verified"),
    Criteria("Middle", "Excellent", "Verified"),
)


@dataclass(frozen=True)
class CustomerPolicy:
    """Bank-specific rules for customer labelling and eligibility."""

    rules: Sequence[LabelRule] = LABEL_RULES
    allowed: Sequence[Criteria] = ALLOWED_CRITERIA
    income_tiers: Tiers = INCOME_TIERS
    credit_tiers: Tiers = CREDIT_TIERS

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> CustomerPolicy:
        """Build a policy from parsed JSON whose keys match attribute names at every level."""
        parsers = {
            "rules": lambda rules: [LabelRule(**rule) for rule in rules],
            "allowed": lambda allowed: [Criteria(**criteria) for criteria in allowed],
            "income_tiers": lambda tiers: Tiers(**tiers),
            "credit_tiers": lambda tiers: Tiers(**tiers),
        }
        return cls(**{name: parsers[name](value) for name, value in config.items()})


def first_matching_label(
    rules: Sequence[LabelRule], default_label: str = "Unrated"
) -> str:
    """Return SQL that labels by `credit_score` and `risk_rating`. A null score matches no rule."""
    label_exprs = []
    for rule in rules:
        condition = (
            f"credit_score BETWEEN {rule.lowest_score:d} AND {rule.highest_score:d}"
        )
        if rule.rating is not None:
            condition += f" AND risk_rating = {text_literal(rule.rating)}"
        label_exprs.append(f"if({condition}, {text_literal(rule.label)}, NULL)")
    return f"coalesce({', '.join([*label_exprs, text_literal(default_label)])})"


def is_allowed(allowed: Sequence[Criteria]) -> str:
    """Return a SQL predicate over columns named after the `Criteria` fields. It is never null."""
    conditions = [
        " AND ".join(
            f"{name} <=> {text_literal(value)}"
            for name, value in criteria._asdict().items()
        )
        for criteria in allowed
    ]
    return " OR ".join(conditions) or "false"
