"""Link analysis for customers who share an email address, phone number or tax id.

Customers are never joined pairwise, since a common identifier such as an office phone would
produce a quadratic number of pairs. Instead, the graph's nodes are the shared identifiers, and two
nodes are connected when a customer has both. This gives at most three edges per customer.

Both reports expect current customer snapshots, with one row per customer.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from tellerlake.operators.aggregates import summarize
from tellerlake.operators.graph import connected_components, nearest_sources
from tellerlake.operators.joins import salted_join
from tellerlake.sources.scratch import stash, workspace

_IS_PEP = "pep_status = 'PEP'"


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Return each customer's cluster id (lowest member id), size and source system count."""
    with workspace(customers.sparkSession) as scratch:
        identifiers = scratch.keep(_shared_identifiers(customers, "source_system"))
        components = connected_components(_build_edges(identifiers), scratch)
        members = summarize(
            identifiers, ["customer_id", "source_system"], node="min(node)"
        )
        members = scratch.keep(
            salted_join(
                members, components, ["node"], "left", "customer_id"
            ).selectExpr(
                "customer_id", "source_system", "coalesce(component, node) AS component"
            )
        )
        clusters = summarize(
            members,
            ["component"],
            cluster_id="min(customer_id)",
            cluster_size="count(*)",
            source_systems="count(DISTINCT source_system)",
        )
        assignments = salted_join(
            members, clusters, ["component"], "inner", "customer_id"
        )
        assignments = stash(assignments.drop("component", "source_system"))
    return customers.join(assignments, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(cluster_id, customer_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
        "coalesce(source_systems, int(source_system IS NOT NULL)) AS source_systems",
    )


def pep_link_distance(customers: DataFrame) -> DataFrame:
    """Return politically exposed persons and linked customers, with hops to the nearest PEP."""
    peps = customers.filter(_IS_PEP).selectExpr(
        "customer_id", "0 AS hops", "customer_id AS source"
    )
    with workspace(customers.sparkSession) as scratch:
        identifiers = scratch.keep(_shared_identifiers(customers, "pep_status"))
        pep_nodes = identifiers.filter(_IS_PEP).selectExpr(
            "node", "customer_id AS source"
        )
        distances = nearest_sources(_build_edges(identifiers), pep_nodes, scratch)
        reachable = salted_join(
            identifiers, distances, ["node"], "inner", "customer_id"
        )
        paths = peps.unionByName(
            reachable.selectExpr("customer_id", "hops + 1 AS hops", "source")
        )
        nearest_pep_expr = "min(struct(hops, source)).source"
        return stash(
            summarize(
                paths,
                ["customer_id"],
                hops="min(hops)",
                nearest_pep_id=nearest_pep_expr,
            )
        )


def _shared_identifiers(customers: DataFrame, attribute: str) -> DataFrame:
    """Return one row per customer and identifier (`node`) shared with another customer."""
    email_expr = (
        f"nullif(translate(trim(email), '{ascii_uppercase}', '{ascii_lowercase}'), '')"
    )
    identifiers_expr = (
        f"array('email:' || {email_expr}, 'phone:' || {_normalize_digits('phone_primary')},"
        f" 'tin:' || {_normalize_digits('tin')})"
    )
    identifiers = customers.selectExpr(
        "customer_id", attribute, f"explode(array_compact({identifiers_expr})) AS node"
    )
    shared_nodes = (
        summarize(identifiers, ["node"], holders="count(*)")
        .filter("holders > 1")
        .select("node")
    )
    return salted_join(identifiers, shared_nodes, ["node"], "left_semi", "customer_id")


def _normalize_digits(column: str) -> str:
    """Build SQL that strips non-digit characters. All-zero placeholder values become null."""
    return f"if({column} RLIKE '[1-9]', regexp_replace({column}, '[^0-9]', ''), NULL)"


def _build_edges(identifiers: DataFrame) -> DataFrame:
    return (
        summarize(identifiers, ["customer_id"], held="collect_list(node)")
        .selectExpr("held", "explode(held) AS node")
        .selectExpr("node", "explode(array_remove(held, node)) AS neighbour")
        .distinct()
    )
