"""Test the shared operators and expressions against simple reference implementations."""

from collections import defaultdict
from datetime import date, datetime
from itertools import accumulate
from random import Random

import pytest

from tellerlake.functions.conversions import convert
from tellerlake.functions.measures import MILLION, rounded_mean, rounded_total
from tellerlake.operators import joins
from tellerlake.operators.aggregates import histogram
from tellerlake.operators.constraints import with_surrogate_id
from tellerlake.operators.graph import connected_components, nearest_sources
from tellerlake.operators.parsing import with_envelope
from tellerlake.operators.ranking import with_exclusive_prefix_sum
from tellerlake.operators.timeline import with_neighbours, with_running_count
from tellerlake.sources.scratch import Workspace, workspace
from tests.support import (
    assert_same_rows,
    day,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

NO_AUTO_OPTIMIZATION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

CAST_CASES = {
    "bigint": {
        "12": 12,
        "2.5": 3,
        "-2.5": -3,
        "2.49": 2,
        "1e3": 1000,
        "1e30": None,
        "x": None,
    },
    "double": {" 1.5 ": 1.5, "-.5": -0.5, "": None, "NaN": None, "5d": None, "$1": None}
    | {"1e308": 1e308, "1e999": None, "-1e999": None},
    "boolean": {"true": True, "FALSE": False, "n": None, "1": None, "unknown": None},
    "date": {
        "2024-02-29": date(2024, 2, 29),
        "2024-02-29T23:00:00-05:00": date(2024, 2, 29),
        "2023-02-29": None,
        "0000-01-01": None,
        "2024": None,
        "2024-01-01 soon": None,
    },
    "timestamp_ntz": {
        "2024-03-10T02:30:00.5+05:30": datetime(2024, 3, 10, 2, 30, 0, 500_000),
        "2024-03-10 02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-03-10": datetime(2024, 3, 10),
        "2024-03-10T25:00:00": None,
        "10:30:00": None,
    },
}


@pytest.fixture
def work(spark):
    with workspace(spark) as scratch_workspace:
        yield scratch_workspace


@pytest.mark.parametrize("type_", CAST_CASES)
def test_convert_casts_valid_strings_and_nulls_invalid_ones(spark, type_):
    input_df = spark.createDataFrame(
        [(text,) for text in CAST_CASES[type_]], "text string"
    )

    assert (
        dict(input_df.selectExpr("text", convert("text", type_)).collect())
        == CAST_CASES[type_]
    )


def test_envelope_requires_exactly_one_valid_json_value(spark):
    # The malformed inputs are synthetic.
    valid = ['{"bank": 1}', ' {"bank": 1}\r\n', '{"bank": 1, "customers": "none"}']
    valid += [
        r'{"bank": 1, "a": "{\"b\": 1, \"b\": 2}", "c": "\u005b", "d": [{}], "e": null}'
    ]
    valid += ["[]", "null", "3", '""']
    invalid = [
        "",
        '{"a": 1} {"a": 2}',
        "{},{}",
        "{}] tail",
        '{},"x"]',
        '{"a": 01}',
        '{"a": NaN}',
    ]
    invalid += [
        '{"a": {"b": 1, "b": 2}}',
        "{'a': 1}",
        '{"a": 1,}',
        '"open',
        "[1",
        "{}]}",
    ]
    invalid += [
        '{"bank": 1, "bank": 1}',
        '{"customers": [{"a": 1, "a": 1}]}',
        '{"bank": NaN}',
    ]
    invalid += ['{}],"all":[{}', '{}],"more":[{}']
    input_df = spark.createDataFrame(
        [(text,) for text in valid + invalid], "text string"
    )

    parsed_df = with_envelope(input_df, "text").selectExpr(
        "text", "is_json", "int(envelope.bank)"
    )

    assert {text for text, is_json, _ in parsed_df.collect() if is_json} == set(valid)
    assert {text for text, _, bank in parsed_df.collect() if bank} == set(valid[:4])


@pytest.mark.parametrize(
    "values, total, mean",
    [
        ([0.1] * 50_000, 0.01, 0.1),
        ([-1_004_999.99, -0.01], -1.01, -502_500.0),
        ([50.0, 50.1] * 3, 0.0, 50.1),
        ([124_999.60], 0.12, 124_999.6),
        ([-4_999.9999999999], 0.0, -5000.0),
        ([0.0499999999] * 3, 0.0, 0.0),
        ([1e30, 125_000.0, -1e30], 0.13, 41_666.7),
        ([1e15, -999_999_999_875_000.0], 0.13, 62_500.0),
        ([1e300, 1e300], 2e294, 1e300),
        ([None], None, None),
    ],
    ids=lambda value: str(value)[:30],
)
def test_ties_round_away_from_zero(spark, values, total, mean):
    df = spark.createDataFrame([(value,) for value in values], "x double")

    result_df = df.selectExpr(rounded_total("x", MILLION, 2), rounded_mean("x", 1))

    assert_same_rows(result_df.collect(), [(total, mean)])


def test_histogram_buckets_round_down(spark):
    df = spark.createDataFrame(
        [(x,) for x in (-0.01, 0.0, 49.999, 50.0, None)], "x double"
    )

    assert histogram(df, "x", 50).collect() == [(-50, 1), (0, 2), (50, 1), (None, 1)]


def test_surrogate_ids_are_unique_and_follow_start_and_step(spark):
    df = with_surrogate_id(spark.range(1000, numPartitions=7), "key", start=10, step=5)

    keys = {row.key for row in df.collect()}

    assert len(keys) == 1000 and min(keys) == 10
    assert all(key % 5 == 0 for key in keys)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_keys(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    key_expr = "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN -1 WHEN 2 THEN id END AS key"
    skewed_df = spark.range(4000).selectExpr("id", key_expr)
    lookup_df = spark.range(100).selectExpr("id AS key", "id * 2 AS value")

    with settings(spark, NO_AUTO_OPTIMIZATION_CONF):
        salted_df = joins.salted_join(skewed_df, lookup_df, ["key"], how, "id")
        rows = salted_df.selectExpr("*", "spark_partition_id() AS task").collect()

    assert_same_rows(
        (row[:-1] for row in rows), skewed_df.join(lookup_df, "key", how).collect()
    )
    for hot_key in {1, -1, None} & {row.key for row in rows}:
        assert len({row.task for row in rows if row.key == hot_key}) > 4


@pytest.mark.parametrize("limit, broadcasts", [(10**6, True), (100, False)])
def test_join_keys_are_broadcast_only_within_size_limit(
    spark, monkeypatch, limit, broadcasts
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)

    with settings(spark, NO_AUTO_OPTIMIZATION_CONF):
        unmatched_df = joins.anti_join(spark.range(50), spark.range(2, 1000))
        matched_df = joins.semi_join(spark.range(1000), spark.range(0, 100, 10))

        assert ("BroadcastExchange" in get_physical_plan(unmatched_df)) == broadcasts
        assert ("BroadcastExchange" in get_physical_plan(matched_df)) == broadcasts
        assert collect_sorted_rows(unmatched_df) == [(0,), (1,)]
        assert collect_sorted_rows(matched_df) == [(id,) for id in range(0, 100, 10)]


@pytest.fixture(scope="module")
def histories():
    """Return sorted (time, count) events per key: dense, sparse and single, on a DST night."""
    rng = Random(3)
    minute_ranges = {
        "dense": range(400),
        "sparse": range(0, 90_000, 600),
        "single": range(1),
    }
    return {
        key: [
            (day(70, minutes=minute), rng.randrange(3))
            for minute in sorted(rng.sample(minute_range, min(100, len(minute_range))))
        ]
        for key, minute_range in minute_ranges.items()
    }


@pytest.fixture(scope="module")
def events(spark, histories):
    rows = [
        (key, *event)
        for key, history in histories.items()
        for event in reversed(history)
    ]
    return spark.createDataFrame(rows, "key string, at timestamp_ntz, n int")


def test_finds_previous_and_next_rows_across_hour_boundaries(events, histories):
    expected = []
    for key, history in histories.items():
        times = [None, *(time for time, _ in history), None]
        expected += [(key, *triple) for triple in zip(times, times[1:], times[2:])]

    result_df = with_neighbours(events, "key", "at", ["n"])

    assert_same_rows(
        collect_sorted_rows(result_df, "key", "previous.at", "at", "next.at"), expected
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_running_count_accumulates_across_hour_boundaries(events, histories, backwards):
    expected = []
    for key, history in histories.items():
        times, counts = zip(*sorted(history, reverse=backwards))
        expected += [(key, *pair) for pair in zip(times, accumulate(counts))]

    result_df = with_running_count(events, "key", "at", "n", "total", backwards)

    assert_same_rows(collect_sorted_rows(result_df, "key", "at", "total"), expected)


def test_exclusive_prefix_sum_accumulates_across_range_partitions(spark, work):
    df = spark.range(600).selectExpr(
        "int(id >= 500) AS group", "-id AS value", "id % 3 AS n"
    )

    with settings(spark, NO_AUTO_OPTIMIZATION_CONF):
        result_df = with_exclusive_prefix_sum(df, "group", "value", "n", "below", work)

    expected_df = df.selectExpr(
        "*", "sum(n) OVER (PARTITION BY group ORDER BY value) - n"
    )
    assert (
        collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
        and len(result_df.inputFiles()) > 4
    )


def build_test_graph(spark, chain_length):
    """Return edges and an adjacency dict for a shuffled chain, a star, a ring and random pairs."""
    rng = Random(5)
    chain = rng.sample(range(chain_length), chain_length)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(5001, 5300)),
        *((6000 + n, 6000 + (n + 1) % 9) for n in range(9)),
        *(rng.sample(range(7000, 7060), 2) for _ in range(40)),
    ]
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    rows = [
        (node, neighbour)
        for node, neighbours in adjacency.items()
        for neighbour in neighbours
    ]
    return spark.createDataFrame(rows, "node bigint, neighbour bigint"), adjacency


def compute_shortest_distances(source, adjacency):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency.get(node, set()) - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components(spark, work):
    edges_df, adjacency = build_test_graph(spark, chain_length=300)

    components = defaultdict(set)
    for row in connected_components(edges_df, work).collect():
        components[row.component].add(row.node)

    expected = {
        frozenset(compute_shortest_distances(node, adjacency)) for node in adjacency
    }
    assert set(map(frozenset, components.values())) == expected


def test_nearest_sources_converges_in_far_fewer_iterations_than_hops(spark, tmp_path):
    edges_df, adjacency = build_test_graph(spark, chain_length=3000)
    sources = [0, 1, 5007, 5003, 6000, 6004, 7001, 7002, 9999]
    sources_df = spark.createDataFrame(
        [(node, node) for node in sources], "node bigint, source bigint"
    )

    result_df = nearest_sources(edges_df, sources_df, Workspace(str(tmp_path)))

    nearest_by_node = {}
    for source in sources:
        for node, hops in compute_shortest_distances(source, adjacency).items():
            nearest_by_node[node] = min(
                nearest_by_node.get(node, (hops, source)), (hops, source)
            )
    expected = [(node, *nearest) for node, nearest in nearest_by_node.items()]
    assert_same_rows(collect_sorted_rows(result_df, "node", "hops", "source"), expected)
    assert (
        max(hops for hops, _ in nearest_by_node.values()) > 700
        and len(list(tmp_path.iterdir())) < 45
    )
