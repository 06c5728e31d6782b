"""Connected components and shortest distances in an undirected graph, using iterative joins.

Edges are (`node`, `neighbour`) rows listed in both directions. Each iteration checkpoints its
result to the caller's workspace. This truncates the lineage, lets the job survive executor loss,
and makes both sides of the next join plain scans, so Spark's adaptive skew handling applies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

from pyspark.sql import DataFrame

from tellerlake.operators.aggregates import summarize, union_all
from tellerlake.sources.scratch import Workspace

# Most searches converge within this many iterations, too few to justify shortcuts and pruning.
_PLAIN_PASSES = 4


def connected_components(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each node that has an edge with `component`, its component's representative node.

    Each iteration contracts every node into a nearby one and keeps the edges between the contracted
    nodes, so the graph shrinks geometrically and a chain of n nodes takes O(log n) iterations. See
    Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
    """
    edges_df, edge_count = workspace.keep_counted(edges_df)
    mappings = []
    while edge_count:
        mappings.append(_pick_merge_targets(edges_df, len(mappings), workspace))
        edges_df, edge_count = workspace.keep_counted(
            _contract_edges(edges_df, mappings[-1])
        )

    components_df = edges_df.selectExpr("node", "node AS component")
    for mapping_df in reversed(mappings):
        target_components_df = components_df.selectExpr("node AS target", "component")
        components_df = mapping_df.join(
            target_components_df, "target", "left"
        ).selectExpr("node", "coalesce(component, target) AS component")
    return components_df


def _pick_merge_targets(
    edges_df: DataFrame, seed: int, workspace: Workspace
) -> DataFrame:
    """Map each node to a merge `target`, ranking nodes by a seeded hash.

    The target is the lowest-ranked neighbour, or that node's own lowest-ranked neighbour if lower.
    """
    rank_expr = f"struct(xxhash64({seed}, neighbour) AS rank, neighbour AS node)"
    min_neighbour_df = workspace.keep(
        summarize(edges_df, ["node"], near=f"min({rank_expr})")
    )
    second_hop_df = min_neighbour_df.selectExpr("node AS via", "near AS far")
    return (
        min_neighbour_df.selectExpr("node", "near", "near.node AS via")
        .join(second_hop_df, "via")
        .selectExpr("node", "least(near, far).node AS target")
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    neighbour_mapping_df = mapping_df.selectExpr(
        "node AS neighbour", "target AS other_target"
    )
    return (
        edges_df.join(mapping_df, "node")
        .join(neighbour_mapping_df, "neighbour")
        .filter("target != other_target")
        .selectExpr("target AS node", "other_target AS neighbour")
        .distinct()
    )


def nearest_sources(
    edges_df: DataFrame, sources_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Run a multi-source shortest-path search from the (`node`, `source`) rows of `sources_df`.

    Each reachable node gets its distance in `hops` and the smallest `source` at that distance. Each
    iteration expands the nodes updated by the previous one. Long searches also add shortcut edges
    of doubling length, so a chain of n nodes takes O(log n) iterations. Settled nodes are pruned
    from the search each time the iteration count doubles.
    """
    paths_df = workspace.keep(edges_df.selectExpr("node", "neighbour", "1 AS length"))
    shortcuts = _chain_shortcuts(paths_df, workspace)
    initial_df = summarize(
        sources_df, ["node"], hops="0", source="min(source)", is_new="true"
    )
    visited_df = workspace.keep(initial_df)
    settled_dfs = []
    for iteration in count(1):
        expanded_df = paths_df.join(visited_df.filter("is_new"), "node").selectExpr(
            "neighbour AS node", "hops + length AS hops", "source", "is_new"
        )
        previous_df = visited_df.selectExpr("* EXCEPT (is_new)", "false AS is_new")
        candidates_df = union_all([previous_df, expanded_df])
        best_df = summarize(
            candidates_df, ["node"], best="min(struct(hops, source, is_new))"
        )
        visited_df, updated_count = workspace.keep_counted(
            best_df.select("node", "best.*"), where="is_new"
        )
        if not updated_count:
            break
        if iteration >= _PLAIN_PASSES:
            paths_df = union_all([paths_df, *islice(shortcuts, 1)])
            if iteration.bit_count() == 1:
                # Distances below the iteration count were already final in the previous iteration.
                settled_dfs.append(visited_df.filter(f"hops < {iteration}"))
                visited_df = visited_df.filter(f"hops >= {iteration}")
                settled_nodes_df = settled_dfs[-1].selectExpr("node AS neighbour")
                paths_df = workspace.keep(
                    paths_df.join(settled_nodes_df, "neighbour", "left_anti")
                )
    nearest_df = summarize(
        union_all([visited_df, *settled_dfs]),
        ["node"],
        best="min(struct(hops, source))",
    )
    return nearest_df.select("node", "best.*")


def _chain_shortcuts(edges_df: DataFrame, workspace: Workspace) -> Iterator[DataFrame]:
    """Yield shortcut edges for non-backtracking walks of 2, 4, 8, ... hops along degree-2 nodes.

    `after` is a walk's second node and `before` is its second-to-last.
    """
    degrees_df = summarize(
        edges_df, ["node"], n="count(*)", ends="array(min(neighbour), max(neighbour))"
    )
    chain_edges_df = degrees_df.filter("n = 2").selectExpr(
        "node", "explode(ends) AS neighbour"
    )
    walks_df, walk_count = workspace.keep_counted(
        chain_edges_df.selectExpr("*", "neighbour AS after", "node AS before")
    )
    length = 2
    while length < walk_count:
        next_walks_df = walks_df.toDF("neighbour", "far", "onward_after", "far_before")
        walks_df, walk_count = workspace.keep_counted(
            walks_df.join(next_walks_df, "neighbour")
            .filter("onward_after != before")
            .selectExpr("node", "far AS neighbour", "after", "far_before AS before")
        )
        yield walks_df.selectExpr("node", "neighbour", f"{length} AS length")
        length *= 2
