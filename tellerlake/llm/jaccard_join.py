"""Self-join of a corpus on the Jaccard similarity of word n-grams, using MinHash LSH.

1. Compute a banded MinHash signature per text. Texts with identical n-gram sets become one node.
2. Shuffle nodes by band hash. Two nodes in the same bucket are a candidate pair.
3. Group buckets with the same smallest node into a neighbourhood, so that each text is shuffled
   about once rather than once per band.
4. In neighbourhoods too large for one task, compare each full n-gram set with a single centre.
   Jaccard distance is a metric, so all nodes within half the maximum distance of the centre (the
   core) are linked to each other. Their links are counted without pairwise comparisons.
5. Verify all other candidates on their full n-gram sets, in tiles of bounded size. Each pair is
   counted exactly once, in the first band it shares. Pairs are never materialized as rows: a tile
   emits each node's link count and one node that it is connected to.
6. Run connected components on those edges to get the near-duplicate clusters.

See Leskovec, Rajaraman and Ullman, "Mining of massive datasets", chapter 3.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.llm.batches import (
    flatten_lists,
    map_batches,
    map_groups,
    to_list_array,
    text_bytes,
)
from tellerlake.llm.groups import join_skewed_groups
from tellerlake.llm.hashing import GOLDEN_GAMMA, mix64, window_hashes, hash_words
from tellerlake.operators.aggregates import summarize
from tellerlake.operators.graph import connected_components
from tellerlake.operators.joins import broadcast_if_small
from tellerlake.sources.scratch import Workspace, stash, workspace

# A tile compares two blocks of about this many n-grams. Short texts are weighted as _MIN_GRAMS,
# which caps a block at about 500 texts.
GRAMS_PER_BLOCK = 1 << 19
_MIN_GRAMS = 1024
_WEIGHT = f"sum(greatest(grams, {_MIN_GRAMS}))"

# A majority vote over this many near-duplicates almost certainly recovers their source text.
_TEXTS_PER_CENTRE = 16

_GRAMS_PER_SLICE = 2048


@dataclass(frozen=True)
class Similarity:
    """Matching settings, including the minimum recall for pairs exactly at the threshold."""

    gram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band) for the longest, most selective bands that meet `recall`."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - (1 - self.threshold**rows_per_band) ** num_bands >= self.recall:
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )

    def grams(self, text: bytes) -> np.ndarray:
        """Return a text's distinct n-gram hashes. A text under n words is treated as one n-gram."""
        words = hash_words(text)
        ngrams = np.sort(window_hashes(words, min(self.gram_words, len(words))))
        return np.append(ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]])


def jaccard_join(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `n_links` for each input row.

    Two rows are linked if the Jaccard similarity of their full n-gram sets is at or above the
    threshold. `n_links` counts the other rows a row is linked to, including exact duplicates. A
    cluster is a connected component of links, and its `class_id` is its smallest `doc_id`.

    A text that is null or has no words forms a singleton cluster with no links. Rows with a null
    or duplicate `doc_id` are treated like any other. Other columns are ignored.
    """
    return _cluster_documents(docs, similarity).select(
        "doc_id", "class_id", "class_size", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` cluster, preserving all columns.

    Null ids sort last. Exactly one row is kept even when entire rows are duplicated.
    """
    duplicates = _cluster_documents(docs, similarity).where("class_size > 1")
    dedup_flags = stash(
        summarize(duplicates, ["row"], is_first="max(is_first)", repeats="count(*)")
    )
    flagged_docs = docs.select(F.struct("*").alias("doc"), _row_key()).join(
        broadcast_if_small(dedup_flags), "row", "left"
    )
    deduplicated = flagged_docs.where("coalesce(is_first AND repeats = 1, true)")
    if not dedup_flags.where("is_first AND repeats > 1").isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("row").orderBy(F.col("doc").cast("string"))
        )
        ranked_ties = flagged_docs.where("is_first AND repeats > 1").withColumn(
            "repeats", row_number
        )
        deduplicated = deduplicated.unionByName(ranked_ties.where("repeats = 1"))
    return deduplicated.select("doc.*")


def _row_key() -> Column:
    """Build a row key that tolerates null or duplicate ids. It sorts by id, nulls last."""
    key = F.struct(
        F.col("doc_id").isNull(), F.col("doc_id").cast("long"), F.xxhash64(text_bytes())
    )
    # Make every field nullable to match materialized keys. Otherwise joining the two would cast
    # this key and reshuffle texts that are already partitioned by it.
    return key.cast(
        "struct<is_nameless: boolean, doc_id: long, text_hash: long>"
    ).alias("row")


def _cluster_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    texts = docs.select(_row_key(), text_bytes().alias("text"))
    with workspace(docs.sparkSession) as scratch:
        signatures = scratch.keep(_compute_signatures(texts, similarity))
        non_empty = signatures.where("grams > 0")
        distinct = summarize(
            non_empty,
            ["fingerprint"],
            row="min(row)",
            copies="count(*)",
            grams="first(grams)",
            bands="first(bands)",
        )
        nodes = scratch.keep(
            distinct.withColumn("node", F.monotonically_increasing_id())
        )
        neighbours = _build_neighbourhoods(nodes, scratch)
        cores = _find_cores(neighbours, nodes, texts, similarity, scratch)
        assignments = _assign_tile_blocks(neighbours, cores, scratch)
        candidates = _candidates(neighbours, nodes, similarity)
        matches = scratch.keep(
            _verify_candidates(assignments, candidates, texts, similarity, scratch)
        )
        clusters = _summarize_clusters(nodes, matches.unionByName(cores), scratch)

        clustered = join_skewed_groups(
            non_empty.select("row", "fingerprint"), clusters, "fingerprint", ["row"]
        )
        empty_docs = signatures.where("grams = 0").selectExpr("row", "row", "1L", "0L")
        return stash(
            clustered.select("row", "first_row", "class_size", "n_links")
            .union(empty_docs)
            .selectExpr(
                "* EXCEPT (first_row)",
                "row.doc_id",
                "first_row.doc_id AS class_id",
                "row = first_row AS is_first",
            )
        )


def _compute_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the 128-bit `fingerprint`, size and band hashes of each row's n-gram set."""
    num_bands, rows_per_band = similarity.banding()
    seeds = mix64(
        np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ) | np.uint64(1)
    # The n-gram hashes are already random, so an odd multiplier is as good as any permutation.
    multipliers = seeds.astype(np.uint32)

    def compute_minhash(ngrams: np.ndarray) -> np.ndarray:
        signature = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(ngrams), _GRAMS_PER_SLICE):
            chunk = ngrams[start : start + _GRAMS_PER_SLICE].astype(np.uint32)
            signature = np.minimum(
                signature, (chunk[:, None] * multipliers).min(axis=0)
            )
        return signature

    def compute_batch_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            ngram_sets = [similarity.grams(text) for text in batch["text"].to_pylist()]
            signatures = np.stack([compute_minhash(ngrams) for ngrams in ngram_sets])
            band_hashes = (
                mix64(signatures + seeds).reshape(-1, rows_per_band).sum(axis=1)
            )
            yield (
                batch["row"],
                [xxhash.xxh3_128_digest(ngrams) for ngrams in ngram_sets],
                [len(ngrams) for ngrams in ngram_sets],
                to_list_array(
                    band_hashes.view(np.int64), [num_bands] * len(ngram_sets)
                ),
            )

    key_type = texts.schema["row"].dataType.simpleString()
    return map_batches(
        texts,
        compute_batch_signatures,
        f"row {key_type}, fingerprint binary, grams int, bands array<long>",
    )


def _build_neighbourhoods(nodes: DataFrame, scratch: Workspace) -> DataFrame:
    """Group shared buckets by `home`, their smallest node, listing each member and its bands."""
    band_entries = nodes.select(
        "node", "grams", F.posexplode("bands").alias("band", "bucket")
    )
    buckets = summarize(band_entries, ["bucket"], home="min(node)", members="count(*)")
    collisions = join_skewed_groups(
        band_entries, scratch.keep(buckets.where("members > 1")), "bucket", ["node"]
    )
    return scratch.keep(
        summarize(
            collisions, ["home", "node", "grams"], home_bands="collect_list(band)"
        )
    )


def _block_count_sql(weight: str, members: str) -> str:
    """Return SQL for the number of blocks needed for `members` nodes with this total `weight`."""
    return f"least(ceil(({weight}) / {GRAMS_PER_BLOCK}), {members})"


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace the `row` key of each materialized node with that row's `text`."""
    matched_texts = texts.join(
        broadcast_if_small(nodes.select("row").distinct()), "row", "left_semi"
    )
    return nodes.join(matched_texts.dropDuplicates(["row"]), "row").drop("row")


def _find_cores(
    neighbours: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    scratch: Workspace,
) -> DataFrame:
    """Return each core node with the core's smallest node as `root` and its intra-core `links`.

    A node is tested only in its largest multi-block neighbourhood, so cores do not overlap. Centres
    are estimated from a small sample; their quality affects performance but never the links found.
    """
    neighbourhoods = summarize(
        neighbours,
        ["home"],
        members="count(*)",
        blocks=_block_count_sql(_WEIGHT, "count(*)"),
    )
    oversized, num_oversized = scratch.keep_counted(neighbourhoods.where("blocks > 1"))
    if not num_oversized:
        return nodes.limit(0).selectExpr("node", "node AS root", "copies AS links")

    memberships = join_skewed_groups(
        neighbours.select("home", "node"), oversized, "home", ["node"]
    )
    assignments = summarize(
        memberships, ["node"], crowd="max(struct(members, home, blocks))"
    )
    assignments = assignments.join(nodes, "node").select(
        "node", "row", "copies", "crowd.*"
    )
    members = scratch.keep(
        assignments.selectExpr("*", "pmod(xxhash64(node), blocks) AS block")
    )
    is_sampled = (
        f"pmod(xxhash64(node), greatest(blocks, members div {_TEXTS_PER_CENTRE})) = 0"
    )
    centres = map_groups(
        _with_texts(members.where(is_sampled), texts),
        ["home"],
        partial(_compute_centre, similarity),
        "home long, blocks long, centre array<long>",
    ).selectExpr("home", "centre", "explode(sequence(0, blocks - 1)) AS block")
    blocks = _with_texts(members, texts).unionByName(centres, allowMissingColumns=True)
    find_core_nodes = partial(_find_nodes_near_centre, similarity)
    core_nodes = scratch.keep(
        map_groups(
            blocks,
            ["home", "block"],
            find_core_nodes,
            "home long, node long, copies long",
        )
    )
    core_stats = summarize(
        core_nodes, ["home"], members="count(*)", root="min(node)", rows="sum(copies)"
    )
    return join_skewed_groups(
        core_nodes, scratch.keep(core_stats), "home", ["node"]
    ).selectExpr("node", "root", "rows - copies AS links")


def _compute_centre(similarity: Similarity, drawn: pa.Table) -> tuple:
    """Build a centre from the n-grams in most sampled texts, making it robust to one text's edits."""
    ngram_sets = [similarity.grams(text) for text in drawn["text"].to_pylist()]
    ngrams, doc_freqs = np.unique(np.concatenate(ngram_sets), return_counts=True)
    centre = ngrams[2 * doc_freqs > len(ngram_sets)].view(np.int64)
    return drawn["home"][:1], drawn["blocks"][:1], to_list_array(centre, [len(centre)])


def _find_nodes_near_centre(similarity: Similarity, block: pa.Table) -> list:
    """Return any nodes in the block that are under half the maximum distance from its centre."""
    centre = flatten_lists(block["centre"]).view(np.uint64)
    members = block.filter(block["node"].is_valid())

    def is_near_centre(text: bytes) -> bool:
        ngrams = similarity.grams(text)
        overlap = len(np.intersect1d(ngrams, centre, assume_unique=True))
        return (
            overlap / (len(ngrams) + len(centre) - overlap)
            > (1 + similarity.threshold) / 2
        )

    core_mask = pa.array(map(is_near_centre, members["text"].to_pylist()), pa.bool_())
    return members.select(["home", "node", "copies"]).filter(core_mask).columns


def _assign_tile_blocks(
    neighbours: DataFrame, cores: DataFrame, scratch: Workspace
) -> DataFrame:
    """Assign each node a `block` per neighbourhood, to be compared with the first `blocks` blocks.

    The neighbourhood's largest core fills the last blocks, which need no comparison with each
    other. A node outside all cores gets a unique negative `core` id.
    """
    neighbours = neighbours.join(
        cores.selectExpr("node", "root AS core"), "node", "left"
    )
    core_stats = summarize(neighbours, ["home", "core"], size="count(*)", load=_WEIGHT)
    neighbourhoods = summarize(
        core_stats,
        ["home"],
        members="sum(size)",
        weight="sum(load)",
        main="max(struct(size, load, core)) FILTER (WHERE core IS NOT NULL)",
    ).selectExpr(
        "home",
        "members",
        "main.core AS main_core",
        f"{_block_count_sql('nvl(main.load, 0)', 'nvl(main.size, 0)')} AS core_blocks",
        f"{_block_count_sql('weight - nvl(main.load, 0)', 'members - nvl(main.size, 0)')} AS rim_blocks",
    )
    split_neighbourhoods = scratch.keep(
        neighbourhoods.where("core_blocks > 0 OR rim_blocks > 1")
    )
    return scratch.keep(
        join_skewed_groups(neighbours, split_neighbourhoods, "home", ["node"], "left")
        .selectExpr(
            "home",
            "node",
            "nvl(core, -1 - node) AS core",
            "if(core = main_core, rim_blocks, nvl(rim_blocks + core_blocks, 1)) AS blocks",
            """if(core = main_core, rim_blocks + pmod(xxhash64(node), core_blocks),
                  pmod(xxhash64(node), nvl(rim_blocks, 1))) AS block""",
        )
        .where("blocks > 0")
    )


def _candidates(
    neighbours: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the nodes that share a bucket, with their `row`, `copies` and per-band `homes`.

    Within a band, `home` identifies a bucket just as its hash does, so the hashes (the bulk of
    `nodes`) are left out of the join. A node that is alone in a bucket is that bucket's `home`.
    """
    num_bands, _ = similarity.banding()
    band_entries = neighbours.select(
        "node", "home", F.explode("home_bands").alias("band")
    )
    buckets_by_node = summarize(
        band_entries,
        ["node"],
        home_of="map_from_entries(collect_list(struct(band, home)))",
    )
    bucket_ids_sql = f"transform(sequence(0, {num_bands - 1}), band -> nvl(try_element_at(home_of, band), node))"
    return buckets_by_node.join(nodes, "node").selectExpr(
        "node", "row", "copies", f"{bucket_ids_sql} AS homes"
    )


def _verify_candidates(
    assignments: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    scratch: Workspace,
) -> DataFrame:
    """Fetch one text per assigned node and run `_verify_tile` on each block pair to be compared.

    Texts are joined last so that they are shuffled only to their block assignments and the tiles.
    """
    tiles = (
        _with_texts(scratch.keep(assignments.join(candidates, "node")), texts)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .selectExpr(
            "* EXCEPT (other, blocks)",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
    )
    # Range partitioning balances row counts; hashing would send several full tiles to one task.
    tile_keys = ["home", "low", "high"]
    verify = partial(_verify_tile, similarity)
    repartitioned = tiles.repartitionByRange(*tile_keys)
    return map_groups(
        repartitioned, tile_keys, verify, "node long, root long, links long"
    )


def _verify_tile(similarity: Similarity, tile: pa.Table) -> tuple:
    """Return each node linked in this tile, with its component `root` and linked row count."""
    node, copies, block = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    core = tile["core"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)

    adjacency = _is_first_shared_bucket(tile, left, right) & (
        core[left, None] != core[right]
    )
    if low == high:
        adjacency = np.triu(adjacency, 1)
    if adjacency.any():
        ngram_sets = [similarity.grams(text) for text in tile["text"].to_pylist()]
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        overlaps = _intersection_sizes(ngram_sets, left, right)
        adjacency &= (
            overlaps / (sizes[left, None] + sizes[right] - overlaps)
            >= similarity.threshold
        )

    link_counts = np.zeros(len(node), np.int64)
    link_counts[left] += adjacency @ copies[right]
    link_counts[right] += copies[left] @ adjacency
    roots = _find_component_roots(node, left, right, adjacency)
    return node[link_counts > 0], roots[link_counts > 0], link_counts[link_counts > 0]


def _is_first_shared_bucket(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose first shared bucket belongs to this tile's neighbourhood."""
    bucket_ids = flatten_lists(tile["homes"]).reshape(len(tile), -1)
    in_neighbourhood = bucket_ids == tile["home"][0].as_py()

    pair_mask = np.zeros((len(left), len(right)), bool)
    for band in reversed(range(bucket_ids.shape[1])):
        same_bucket = bucket_ids[left, band, None] == bucket_ids[right, band]
        pair_mask = (same_bucket & in_neighbourhood[left, band, None]) | (
            ~same_bucket & pair_mask
        )
    return pair_mask


def _intersection_sizes(
    ngram_sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes as products of incidence matrices over shared n-grams."""
    set_ids = np.repeat(
        np.arange(len(ngram_sets)), [len(ngrams) for ngrams in ngram_sets]
    )
    ngrams = pd.factorize(np.concatenate(ngram_sets))[0]
    is_shared = np.bincount(ngrams) > 1
    set_ids = set_ids[is_shared[ngrams]]
    columns = (np.cumsum(is_shared) - 1)[ngrams[is_shared[ngrams]]]
    order = np.argsort(columns)
    split_points = np.searchsorted(
        columns[order], range(0, is_shared.sum(), _GRAMS_PER_SLICE)
    )

    overlaps = np.zeros((len(left), len(right)))
    for chunk in np.split(order, split_points[1:]):
        incidence = np.zeros(
            (len(ngram_sets), min(_GRAMS_PER_SLICE, is_shared.sum())), np.float32
        )
        incidence[set_ids[chunk], columns[chunk] % _GRAMS_PER_SLICE] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps


def _find_component_roots(
    node: np.ndarray, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its connected component within this tile."""
    roots = node.copy()
    prev_roots = None
    sentinel = np.iinfo(np.int64).max
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots.copy()
        for dst, src, edges in ((left, right, adjacency), (right, left, adjacency.T)):
            neighbour_min = np.where(edges, roots[src], sentinel).min(
                axis=1, initial=sentinel
            )
            roots[dst] = np.minimum(roots[dst], neighbour_min)
    return roots


def _summarize_clusters(
    nodes: DataFrame, matches: DataFrame, scratch: Workspace
) -> DataFrame:
    """For each `fingerprint`, return its per-row link count and its cluster's first row and size."""
    edges = matches.where("node != root").selectExpr(
        "stack(2, node, root, root, node) AS (node, neighbour)"
    )
    link_counts = summarize(matches, ["node"], links="sum(links)")
    members = scratch.keep(
        nodes.join(connected_components(edges.distinct(), scratch), "node", "left")
        .join(link_counts, "node", "left")
        .selectExpr(
            "fingerprint",
            "row",
            "copies",
            "coalesce(component, node) AS component",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    components = summarize(
        members,
        ["component"],
        members="count(*)",
        first_row="min(row)",
        class_size="sum(copies)",
    )
    multi_node_components = scratch.keep(components.where("members > 1"))
    return scratch.keep(
        join_skewed_groups(
            members, multi_node_components, "component", ["fingerprint"], "left"
        ).selectExpr(
            "fingerprint",
            "copies AS members",
            "coalesce(first_row, row) AS first_row",
            "coalesce(class_size, copies) AS class_size",
            "n_links",
        )
    )
