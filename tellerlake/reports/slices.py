"""Filter the star schema to a subset of customers so that any report can run on that subset."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.operators.joins import salted_join
from tellerlake.reports.views import view
from tellerlake.schema.star import DIM_CUSTOMER, FACTS, GoldTable, Star


@dataclass(frozen=True)
class CustomerSlice:
    """Allowed values for three customer attributes. None disables that attribute's filter."""

    segments: Sequence[str] | None = None
    ratings: Sequence[str] | None = None
    regions: Sequence[str] | None = None

    def keep(self, customers: DataFrame) -> DataFrame:
        """Return customers that match every active filter exactly. Nulls never match."""
        filters = {
            "customer_segment": self.segments,
            "risk_rating": self.ratings,
            "primary_branch_region": self.regions,
        }
        for column, values in filters.items():
            if values is not None:
                customers = customers.filter(F.col(column).isin(*values))
        return customers


def slice_star(star: Star, customer_slice: CustomerSlice) -> Star:
    """Filter the star to matching customers and all their facts, regardless of booking branch."""
    if customer_slice == CustomerSlice():
        return star

    def load(table: GoldTable) -> DataFrame:
        if table in FACTS:
            ids = customer_slice.keep(star.customers).select("customer_id")
            return salted_join(
                star.table(table), ids, ["customer_id"], "left_semi", table.key
            )
        return (
            customer_slice.keep(star.customers)
            if table is DIM_CUSTOMER
            else star.table(table)
        )

    return Star(load)


def sliced_kpis(star: Star, customer_slice: CustomerSlice) -> DataFrame:
    """Return the KPI summary for a customer slice.

    The view already excludes other customers' facts, so only the customer dimension is filtered.
    """
    return view(
        "kpi_summary", star.replacing(DIM_CUSTOMER, customer_slice.keep(star.customers))
    )
