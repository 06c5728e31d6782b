import random
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import pyarrow as pa
import pytest

from tellerlake.llm import jaccard_join as module
from tellerlake.llm.jaccard_join import Similarity, drop_near_duplicates, jaccard_join
from tellerlake.sources.scratch import stash
from tests.llm.corpora import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    generate_words,
    collect_rows,
    split_words,
)
from tests.support import settings, get_shuffled_columns


def brute_force(rows):
    """Compute (doc_id, class_id, class_size, n_links) for each row by comparing all pairs."""
    texts = [split_words(row["text"]) for row in rows]
    shingles = [
        {tuple(w[n : n + 5]) for n in range(max(len(w) - 4, bool(w)))} for w in texts
    ]
    link_counts = Counter()
    classes = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts.update([a, b])
            merged = classes[a] | classes[b]
            for member in merged:
                classes[member] = merged
    member_ids = [
        {rows[member]["doc_id"] for member in members} - {None} for members in classes
    ]
    return Counter(
        (
            row["doc_id"],
            min(member_ids[n], default=None),
            len(classes[n]),
            link_counts[n],
        )
        for n, row in enumerate(rows)
    )


def make_near_duplicate_corpus():
    """Build exact duplicates, a partly linked near-duplicate cluster, a chain, and edge cases."""
    rng = random.Random(1)
    base_words = generate_words("base", 120)
    chain_words = generate_words("chain", 400)
    cluster = [
        [f"typo{n}" if rng.random() < 0.012 else word for word in base_words]
        for n in range(70)
    ]
    chain = [chain_words[8 * n : 8 * n + 100] for n in range(30)]
    boundary_words = generate_words("edge", 104)
    at_and_below_threshold = [boundary_words, boundary_words[:84], boundary_words[-83:]]
    short_variants = ["a b c", "a\nb  c ", "a b", "A b c"]
    texts = [
        *cluster,
        *chain,
        *at_and_below_threshold,
        *short_variants,
        *[generate_words("copy", 30)] * 25,
    ]
    rng.shuffle(texts)
    rows = [make_document(n, text) for n, text in enumerate(texts)]
    return [
        *rows,
        make_document(None, base_words),
        *make_edge_case_documents(),
        *make_edge_case_documents()[:3],
    ]


def test_banding_uses_longest_bands_that_meet_target_recall():
    bands, rows_per_band = Similarity().banding()

    assert (bands, rows_per_band) == (31, 6)
    assert (
        (1 - 0.8**rows_per_band) ** bands
        <= 0.0001
        < (1 - 0.8**rows_per_band) ** (bands - 1)
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Similarity(max_hashes=3).banding()


def test_links_and_classes_match_brute_force(spark):
    rows = make_near_duplicate_corpus()

    result_df = jaccard_join(
        make_documents_df(spark, rows, clashing=["row", "node", "class_id", "n_links"])
    )

    assert Counter(map(tuple, result_df.collect())) == brute_force(rows)


def test_tiling_and_salting_do_not_change_results(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(module, "GRAMS_PER_BLOCK", 4000)
    rows = make_near_duplicate_corpus()

    assert Counter(
        map(tuple, jaccard_join(make_documents_df(spark, rows)).collect())
    ) == brute_force(rows)


def test_counts_links_in_dense_cluster_without_enumerating_pairs(spark, monkeypatch):
    base_words = generate_words("crowd", 150)
    size = 3000
    row_counts = Counter()
    map_groups = module.map_groups
    cluster = [
        make_document(
            n, [*base_words[: n % 150], f"typo{n}", *base_words[n % 150 + 1 :]]
        )
        for n in range(size)
    ]

    def map_groups_spy(df, keys, *args):
        row_counts[keys[-1]] += df.count()
        return map_groups(df, keys, *args)

    monkeypatch.setattr(module, "map_groups", map_groups_spy)
    result_df = jaccard_join(make_documents_df(spark, cluster))

    assert sorted(map(tuple, result_df.collect())) == [
        (n, 0, size, size - 1) for n in range(size)
    ]
    assert (
        row_counts["high"] == 0
        and row_counts["home"] < 50
        and row_counts.total() < 1.1 * size
    )


def test_tile_input_shuffles_text_twice_and_excludes_band_hashes(spark, monkeypatch):
    monkeypatch.setattr(module, "map_groups", Mock(side_effect=module.map_groups))
    rows = make_near_duplicate_corpus()

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = jaccard_join(stash(make_documents_df(spark, rows)))
        shuffles = get_shuffled_columns(module.map_groups.call_args.args[0])

    # In the deduplication shuffle, Spark names the text column `first`.
    assert sum("text" in columns or "first" in columns for columns in shuffles) == 2
    assert not any("bands" in columns for columns in shuffles)
    assert Counter(map(tuple, result_df.collect())) == brute_force(rows)


def test_core_nodes_are_strictly_within_half_the_distance_threshold():
    similarity = Similarity()
    words = generate_words("core", 104)
    centre = dict(home=0, node=None, copies=None, text=None)
    centre["centre"] = similarity.grams(" ".join(words).encode()).view("int64")
    members = [
        dict(
            home=0, node=n_grams, copies=1, text=" ".join(words[: n_grams + 4]).encode()
        )
        for n_grams in (100, 91, 90, 80)
    ]
    block = pa.Table.from_pylist([centre, *members])

    assert module._find_nodes_near_centre(similarity, block)[1].to_pylist() == [100, 91]
    assert module._find_nodes_near_centre(similarity, block[1:])[1].to_pylist() == []
    assert module._find_nodes_near_centre(similarity, block[:1])[1].to_pylist() == []


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    base_words = generate_words(1, 200)
    other_words = generate_words(2, 200)
    canonical_row = make_document(3, base_words)
    unique_row = make_document(3, other_words)
    empty_rows = [make_document(8, ""), make_document(9, None)]
    rows = [
        make_document(None, base_words),
        make_document(7, [*base_words, "more"]),
        canonical_row,
        canonical_row,
        unique_row,
        *empty_rows,
    ]

    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows, clashing=["row", "doc", "repeats"])
    )

    expected = [
        (*row.values(), "mine", "mine", "mine")
        for row in (canonical_row, unique_row, *empty_rows)
    ]
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(jaccard_join(make_documents_df(spark, []))) == []
