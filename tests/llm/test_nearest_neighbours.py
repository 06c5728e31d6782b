from functools import reduce
from operator import add

import numpy as np
import pyarrow.parquet as pq
import pytest
from tellerlake.llm import nearest_neighbours as module
from tellerlake.llm.nearest_neighbours import Forest, SearchSettings, nearest_neighbours

NAN, INF = float("nan"), float("inf")


def table(spark, rows):
    rows = [(vec_id, vector, "mine", "mine") for vec_id, vector in rows]
    schema = "vec_id long, embedding array<double>, id string, rank string"
    return spark.createDataFrame(rows, schema)


def recall(result, vectors, query_ids, k):
    """Check the ranking and exact scores, then return recall@k against brute-force search."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    true_positives = 0
    for query_id in query_ids:
        hits = sorted(row[1:] for row in result if row.query_id == query_id)
        sort_keys = [
            (-reduce(add, np.multiply(vectors[query_id], vectors[hit_id])), hit_id)
            for _, hit_id, _ in hits
        ]
        assert hits == [
            (rank, hit_id, -neg_score)
            for rank, (neg_score, hit_id) in enumerate(sorted(set(sort_keys)), 1)
        ]
        assert len(hits) == k and query_id not in [hit[1] for hit in hits]
        ranked_ids = ids[np.lexsort((ids, -(matrix * vectors[query_id]).sum(axis=1)))]
        true_positives += len(
            set(ranked_ids[ranked_ids != query_id][:k]) & {hit[1] for hit in hits}
        )
    assert len(result) == k * len(query_ids)
    return true_positives / len(result)


def test_forest_walk_starts_at_query_leaves_and_visits_all_leaves():
    sample = np.random.default_rng(0).normal(size=(256, 8))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    forest = Forest.fit(sample, radius=1.0, trees=3, depth=4, seed=0)

    visited_leaves = list(forest.walk(sample[5]))

    assert np.bincount(forest.leaves(sample).ravel()).tolist() == [16] * 48
    assert visited_leaves[:3] == forest.leaves(sample)[5].tolist() and sorted(
        visited_leaves
    ) == list(range(48))


@pytest.mark.parametrize(
    "shape", ["uniform", "clustered", "unequal lengths", "one third equal"]
)
def test_recall_against_brute_force(spark, as_if_large, monkeypatch, shape):
    monkeypatch.setattr(module, "ROWS_PER_BLOCK", 40)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 24))
    if shape == "clustered":
        matrix += 4 * rng.normal(size=(30, 24))[rng.integers(30, size=3000)]
    elif shape == "unequal lengths":
        matrix *= rng.lognormal(size=(3000, 1))
    elif shape == "one third equal":
        matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(spark, vectors.items())
    settings = SearchSettings(leaf_size=40, sample_rows=1000)

    result = nearest_neighbours(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, 10, settings
    ).collect()

    assert recall(result, vectors, range(0, 3000, 7), k=10) >= 0.9


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 5.0]),
        *[(4, [2.0, -1.0])] * 2,
        (7, [-3.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [-INF, 1.0],
        [9.0, 9.0, 9.0],
    ]
    vectors_df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 20), (None, [5.0, 5.0])]
    )

    result_df = nearest_neighbours(
        vectors_df.filter("vec_id = 0 OR vec_id >= 20"), vectors_df, k=20
    )

    assert sorted(result_df.collect()) == [
        (0, 1, 4, 2.0),
        (0, 2, 9, 2.0),
        (0, 3, 7, -3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_other_vectors(spark, rows):
    result_df = nearest_neighbours(table(spark, rows), table(spark, rows), k=3)

    assert result_df.collect() == []
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
