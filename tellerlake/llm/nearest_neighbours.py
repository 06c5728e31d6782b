"""Approximate maximum inner product search (MIPS) with a forest of random-projection trees.

Each tree level projects onto a random direction, and each node splits at its median projection.
Splits are fitted on a bounded sample, then every vector is assigned to one leaf per tree. A query
traverses all trees best-first with one priority queue, always expanding the nearest branch.
Spark groups queries and vectors by leaf, and the candidates in each leaf are scored exactly.
See Dasgupta and Sinha, "Randomized partition trees for exact nearest neighbor search", 2013.

The number of leaves to probe depends on the data, so it is tuned: a sample of queries is searched
by brute force, and the smallest leaf budget that reaches the target recall on that sample is used.

The trees search by distance rather than inner product. Adding one coordinate gives all vectors the
same norm, which makes the two rankings equivalent (Bachrach et al., RecSys 2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.llm.batches import (
    apply_arrow_udf,
    map_batches,
    map_groups,
    to_matrix,
    to_list_array,
)
from tellerlake.llm.groups import join_skewed_groups
from tellerlake.sources.scratch import Workspace, stash, workspace

# Approximate cap on both the queries and the vectors scored together, regardless of leaf size.
ROWS_PER_BLOCK = 2048

_HITS = "query_id long, hits array<struct<loss double, vec_id long>>"


@dataclass(frozen=True)
class SearchSettings:
    """Index and search parameters.

    Splits are fitted on `sample_rows` vectors. The number of leaves to probe is tuned on
    `tuning_queries` queries.
    """

    trees: int = 8
    leaf_size: int = 256
    recall: float = 0.96
    sample_rows: int = 32_768
    tuning_queries: int = 256
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """A forest of complete binary trees. Node 1 is the root, and node n has children 2n and 2n + 1.

    `directions` is indexed by (tree, level, coordinate) and `splits` by (tree, node). Leaf ids are
    unique across the forest. `radius` is an upper bound on the norm of the indexed vectors.
    """

    directions: np.ndarray
    splits: np.ndarray
    radius: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, trees: int, depth: int, seed: int
    ) -> Forest:
        """Generate random directions and split each node at its samples' median projection."""
        directions = np.random.default_rng(seed).normal(
            size=(trees, depth, sample.shape[1] + 1)
        )
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        forest = cls(directions, np.zeros((trees, 2**depth)), radius)
        projections = forest._project_vectors(sample)
        for tree in range(trees):
            node_rows = {1: np.arange(len(sample))}
            for node in range(1, 2**depth):
                values = projections[node_rows[node], tree, node.bit_length() - 1]
                forest.splits[tree, node] = np.median(values)
                halves = np.array_split(node_rows.pop(node)[np.argsort(values)], 2)
                node_rows[2 * node], node_rows[2 * node + 1] = halves
        return forest

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        (trees, leaves_per_tree), projections = (
            self.splits.shape,
            self._project_vectors(vectors),
        )
        nodes = np.ones((len(vectors), trees), np.int64)
        for level in range(projections.shape[2]):
            nodes = 2 * nodes + (
                projections[:, :, level] > self.splits[np.arange(trees), nodes]
            )
        return nodes + (np.arange(trees) - 1) * leaves_per_tree

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids best-first, by the sum of squared margins of the splits crossed."""
        query = query / np.abs(query).max()
        projections = (
            self.directions[:, :, :-1] @ query / np.linalg.norm(query)
        ).tolist()
        trees, leaves_per_tree = self.splits.shape
        queue = [(0.0, tree, 1) for tree in range(trees)]
        while queue:
            distance, tree, node = heappop(queue)
            while node < leaves_per_tree:
                margin = projections[tree][node.bit_length() - 1] - self.splits.item(
                    tree, node
                )
                node = 2 * node + (margin > 0)
                heappush(queue, (distance + margin**2, tree, node ^ 1))
            yield node + (tree - 1) * leaves_per_tree

    def _project_vectors(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        padding = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return np.inner(np.column_stack([scaled, padding]), self.directions)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate top `k` vectors by inner product for each query.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Returns `query_id`, a
    one-based `rank`, `vec_id` and `score`, the double-precision inner product of the original
    vectors. Ties are broken by the smaller id. A query never matches its own id, and matches all
    other vectors if there are fewer than `k`.

    Rows are dropped if the id is null, or if the vector is null, all zeros, has a null, infinite or
    NaN component, or does not have the most common dimension of the indexed vectors. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Empty inputs produce an
    empty result.
    """
    with workspace(vectors.sparkSession) as scratch:
        vectors = scratch.keep(
            _limit_duplicate_vectors(_select_valid_vectors(vectors), k + 1)
        )
        dim, num_vectors, radius = _get_vector_stats(vectors)
        vectors = vectors.filter(F.size("vector") == dim)
        queries, num_queries = scratch.keep_counted(
            _select_valid_vectors(queries).filter(F.size("vector") == dim)
        )
        if not num_queries:
            return _merge_hits(queries.sparkSession.createDataFrame([], _HITS), k, 1)

        sample = _sample_by_hash(vectors, num_vectors, settings.sample_rows)[1]
        max_leaves = min(
            num_vectors // max(settings.leaf_size, 2 * (k + 1)), len(sample)
        )
        depth = max(max_leaves.bit_length() - 1, 0)
        forest = Forest.fit(
            sample, radius, settings.trees if depth else 1, depth, settings.seed
        )
        tuning_sample = _sample_by_hash(queries, num_queries, settings.tuning_queries)
        leaf_budget = _tune_leaf_budget(
            forest, *tuning_sample, vectors, k, settings.recall
        )
        hits = _search_leaves(forest, leaf_budget, queries, vectors, k, scratch)
        return stash(_merge_hits(hits, k, settings.trees))


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Filter to finite, non-zero vectors with non-null ids, and deduplicate by id.

    Float vectors stay in single precision until scoring, which halves the shuffle size.
    """
    rows = rows.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
    if dict(rows.dtypes)["vector"] != "array<float>":
        rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    rows = rows.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _limit_duplicate_vectors(vectors: DataFrame, copies: int) -> DataFrame:
    """Keep at most `copies` rows per distinct vector, choosing the smallest ids.

    The dropped rows would lose every tie-break, so results are unchanged. Spark also applies the
    limit before the shuffle, so a heavily duplicated vector does not cause skew.
    """
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        vectors.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= copies)
        .drop("copy")
    )


def _get_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the most common dimension, and the count and maximum norm of vectors that have it."""
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    stats_by_dim = vectors.groupBy(F.size("vector").alias("width")).agg(
        F.count("*").alias("count"), F.max(norm)
    )
    return tuple(stats_by_dim.orderBy(F.desc("count"), "width").first() or (0, 0, 0.0))


def _sample_by_hash(
    rows: DataFrame, count: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ids and vectors of the `size` rows with the lowest id hashes."""
    hash_fraction = F.pmod(F.xxhash64("id"), F.lit(1 << 62)) / (1 << 62)
    candidates = rows.filter(hash_fraction <= (2 * size + 50) / count)
    sample = candidates.orderBy(hash_fraction, "id").limit(size).toArrow()
    return sample["id"].to_numpy(), to_matrix(sample["vector"])


def _tune_leaf_budget(
    forest: Forest,
    ids: np.ndarray,
    queries: np.ndarray,
    vectors: DataFrame,
    k: int,
    recall: float,
) -> int:
    """Return the minimum number of leaves to probe to reach the target `recall` on `queries`."""

    def search_brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            candidates = to_matrix(batch["vector"])
            vec_ids = batch["id"].to_numpy()
            query_idx, vector_idx, scores = _select_top_k(
                ids, queries, vec_ids, candidates, k
            )
            yield query_idx, vec_ids[vector_idx], scores, list(
                forest.leaves(candidates)[vector_idx]
            )

    schema = "query long, id long, score double, leaves array<long>"
    batch_top_k = map_batches(vectors, search_brute_force, schema)
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "id")
    )
    ground_truth = batch_top_k.withColumn("rank", rank).filter(F.col("rank") <= k)
    required_probes = []
    for query_idx, neighbour_leaves in (
        ground_truth.groupBy("query").agg(F.collect_list("leaves")).collect()
    ):
        for num_probes, leaf in enumerate(forest.walk(queries[query_idx]), 1):
            required_probes += [
                num_probes for leaves in neighbour_leaves if leaf in leaves
            ]
            neighbour_leaves = [
                leaves for leaves in neighbour_leaves if leaf not in leaves
            ]
            if not neighbour_leaves:
                break
    return int(np.quantile(required_probes or [1], recall, method="higher"))


def _search_leaves(
    forest: Forest,
    leaf_budget: int,
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    scratch: Workspace,
) -> DataFrame:
    """Return each query's top `k` `hits` from every block of the leaves it probes."""
    spark = vectors.sparkSession

    def assign_leaves(batch: pa.Array) -> list:
        return list(forest.leaves(to_matrix(batch)))

    indexed = scratch.keep(
        vectors.withColumn(
            "leaves", apply_arrow_udf(spark, assign_leaves, "array<long>", "vector")
        )
    )
    indexed = indexed.select("id", "vector", F.explode("leaves").alias("leaf"))
    # Safe to collect: there are at most `trees` * `sample_rows` leaves.
    counts = indexed.groupBy("leaf").count().toArrow()
    leaf_sizes = np.bincount(counts["leaf"], counts["count"], forest.splits.size)

    def select_leaves(query: np.ndarray) -> list[int]:
        """Select `leaf_budget` leaves, adding more until one tree supplies `k` other vectors."""
        leaf_iter = forest.walk(query)
        leaves_per_tree = forest.splits.shape[1]
        selected = list(islice(leaf_iter, leaf_budget))
        for leaf in leaf_iter:
            if (
                np.bincount(
                    np.array(selected) // leaves_per_tree, leaf_sizes[selected]
                ).max()
                > k
            ):
                break
            selected.append(leaf)
        return [leaf for leaf in selected if leaf_sizes[leaf]]

    def select_leaves_batch(batch: pa.Array) -> list:
        return [select_leaves(query) for query in to_matrix(batch)]

    probe_leaves = apply_arrow_udf(spark, select_leaves_batch, "array<long>", "vector")
    probes = scratch.keep(queries.withColumn("leaves", probe_leaves))
    probes = probes.select("id", "vector", F.explode("leaves").alias("leaf"))
    rows = indexed.withColumn("asks", F.lit(False)).union(
        probes.withColumn("asks", F.lit(True))
    )
    group_keys = ["leaf", "query_block", "vector_block"]
    return map_groups(
        _partition_into_blocks(rows, scratch),
        group_keys,
        partial(_score_cell, k),
        _HITS,
    )


def _partition_into_blocks(rows: DataFrame, scratch: Workspace) -> DataFrame:
    """Hash-partition each leaf's queries and vectors into blocks.

    Each query is replicated across the leaf's vector blocks, and vice versa.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.count_if(condition) / ROWS_PER_BLOCK)

    leaf_stats = rows.groupBy("leaf").agg(
        F.count("*").alias("members"),
        count_blocks(F.col("asks")).alias("query_blocks"),
        count_blocks(~F.col("asks")).alias("vector_blocks"),
    )
    return (
        join_skewed_groups(
            rows, scratch.keep(leaf_stats.filter("query_blocks > 0")), "leaf", ["id"]
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(id), if(asks, query_blocks, vector_blocks)) AS own",
            "explode(sequence(0, if(asks, vector_blocks, query_blocks) - 1)) AS other",
        )
        .selectExpr(
            *rows.columns,
            "if(asks, own, other) AS query_block",
            "if(asks, other, own) AS vector_block",
        )
    )


def _score_cell(k: int, cell: pa.Table) -> tuple:
    ids = cell["id"].to_numpy()
    vectors = to_matrix(cell["vector"])
    is_query = cell["asks"].to_numpy()
    query_idx, vector_idx, scores = _select_top_k(
        ids[is_query], vectors[is_query], ids[~is_query], vectors[~is_query], k
    )
    hits = pa.StructArray.from_arrays(
        [0.0 - scores, ids[~is_query][vector_idx]], ["loss", "vec_id"]
    )
    return ids[is_query], to_list_array(
        hits, np.bincount(query_idx, minlength=is_query.sum())
    )


def _select_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, vector indices and scores of each query's top `k`, in rank order.

    Matrix multiplication rounds differently across blocks, so it is only used to select candidates.
    These are rescored in a fixed summation order to keep scores and ties consistent across blocks.
    """
    approx_scores = np.where(query_ids[:, None] == ids, -np.inf, queries @ vectors.T)
    threshold = (
        np.partition(approx_scores, -k, axis=1)[:, -k] if len(ids) > k else -np.inf
    )
    tolerance = 1e-11 * np.abs(queries).sum(axis=1) * np.abs(vectors).max(initial=0)
    query_idx, vector_idx = np.nonzero(
        ~(approx_scores < (threshold - tolerance)[:, None])
        & (query_ids[:, None] != ids)
    )

    scores = np.zeros(len(query_idx))
    for query_coords, vector_coords in zip(
        queries.T.copy(), vectors.T.copy(), strict=True
    ):
        scores += query_coords[query_idx] * vector_coords[vector_idx]
    order = np.lexsort((ids[vector_idx], -scores, query_idx))
    order = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[order], vector_idx[order], scores[order]


def _merge_hits(hits: DataFrame, k: int, trees: int) -> DataFrame:
    """Merge each query's hits into a deduplicated top `k`. A hit occurs at most once per tree."""
    candidates = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k * trees)
    top_k = hits.groupBy("query_id").agg(
        F.slice(F.array_distinct(candidates), 1, k).alias("hits")
    )
    return top_k.select("query_id", F.posexplode("hits")).selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.loss AS score"
    )
