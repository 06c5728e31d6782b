from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tellerlake.llm import mixing
from tellerlake.llm.mixing import (
    OTHERS,
    earliest_deadline_first,
    mix_sources,
    tempered_weights,
)
from tests.llm.corpora import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    collect_rows,
)


def make_corpus(**sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [make_document(n, "text", source=source) for n, source in enumerate(sources)]


def max_share_deviation(order, weights):
    """Return the maximum deviation of any source from its target count over all prefixes."""
    counts = Counter()
    total_weight = sum(weights.values())
    max_deviation = 0
    for length, source in enumerate(order, 1):
        counts[source] += 1
        deviations = (
            abs(counts[name] - Fraction(weight * length, total_weight))
            for name, weight in weights.items()
        )
        max_deviation = max(max_deviation, *deviations)
    return max_deviation


def collect_in_mix_order(result):
    rows = [row for row in result if row["position"] is not None]
    rows.sort(key=lambda row: row["position"])
    assert [row["position"] for row in rows] == list(range(len(rows)))
    return rows


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=8))
def test_sources_stay_within_one_block_of_target_share(weights):
    schedule = earliest_deadline_first(weights)
    source_by_slot = {
        slot: source for source, slots in enumerate(schedule) for slot in slots
    }

    order = [source_by_slot[slot] for slot in range(sum(weights))]

    assert max_share_deviation(order * 2, dict(enumerate(weights))) < 1


def test_release_times_throttle_high_weight_source():
    assert earliest_deadline_first([4, 1, 1, 1, 1]) == [
        [0, 2, 4, 6],
        [1],
        [3],
        [5],
        [7],
    ]


def test_blocks_meet_deadlines_until_a_source_is_exhausted(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_MIN_BUCKETS", 7)
    rows = make_corpus(web=900, books=101, code=400, spam=50)
    weights = dict(web=50, books=20, code=30)

    result = collect_rows(
        mix_sources(make_documents_df(spark, rows), weights, block_size=4)
    )

    mix = collect_in_mix_order(result)
    assert len(result) == len(rows)
    assert max_share_deviation([row["source"] for row in mix[::4]], weights) < 1
    assert all(row["source"] == mix[4 * row["slot"]]["source"] for row in mix)
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in mix)
    assert Counter(row["source"] for row in mix) == dict(web=256, books=100, code=152)


def test_order_depends_on_seed_not_partitioning(spark):
    docs_df = make_documents_df(spark, make_corpus(a=40, b=40))
    weights = dict(a=1, b=1)

    def get_doc_order(df, seed):
        mix = collect_in_mix_order(collect_rows(mix_sources(df, weights, seed=seed)))
        return [row["doc_id"] for row in mix]

    assert (
        get_doc_order(docs_df, 0)
        == get_doc_order(docs_df.repartition(5), 0)
        != get_doc_order(docs_df, 1)
    )


def test_assigns_positions_to_all_edge_case_rows(spark):
    rows = make_edge_case_documents() + make_corpus(unnamed=11, banned=3)
    docs_df = make_documents_df(
        spark, rows, clashing=["position", "rank", "stream", "doc", "mix", "count"]
    )

    result = collect_rows(mix_sources(docs_df, {"web": 1, "banned": 0, OTHERS: 1}))

    assert [row["source"] == "web" for row in collect_in_mix_order(result)] == [
        True,
        False,
    ] * 13
    assert [(row["rank"], row["doc"], row["mix"]) for row in result] == [
        ("mine",) * 3
    ] * len(rows)


def test_tempered_weights_downsample_only_large_sources(spark):
    docs_df = make_documents_df(spark, make_corpus(web=400, books=100, a=12, b=13))

    assert dict(tempered_weights(docs_df).collect()) == dict(
        web=283, books=100, a=12, b=13
    )


def test_rare_source_is_included_with_its_own_weight(spark):
    docs_df = make_documents_df(spark, make_corpus(web=20_000, books=9_998, rare=1))

    weights_df = tempered_weights(docs_df)

    assert dict(weights_df.collect()) == dict(web=17_501, books=9_998, rare=1)
    assert (
        mix_sources(docs_df, weights_df).filter("source = 'rare'").first()["position"]
        is not None
    )


def test_long_tail_sources_are_not_downsampled(spark):
    tail_sizes = {f"site{n}": 2 for n in range(12_000)}
    docs_df = make_documents_df(spark, make_corpus(web=10_000, **tail_sizes))

    mix = collect_in_mix_order(
        collect_rows(mix_sources(docs_df, tempered_weights(docs_df)))
    )

    # The web quota is 34,000 * 100 / (100 + 12,000 * sqrt(2)) pages; one more starts the next period.
    assert Counter(row["source"] for row in mix) == dict(web=199 + 1, **tail_sizes)


@pytest.mark.parametrize(
    "weights",
    [
        [1, 10_000],
        [1] * 300 + [2] * 40 + [7, 7, 90, 400],
        sorted(Random(1).choices(range(1, 40), k=60)),
        sorted(900 // n for n in range(1, 400)),
    ],
)
def test_partitioned_schedule_matches_sequential_schedule(
    spark, monkeypatch, as_if_large, weights
):
    monkeypatch.setattr(mixing, "_MIN_SLOTS_PER_STRETCH", 1)
    source_weights = {f"site{n:03}": weight for n, weight in enumerate(weights)}

    mix = collect_in_mix_order(
        collect_rows(
            mix_sources(
                make_documents_df(spark, make_corpus(**source_weights)), source_weights
            )
        )
    )

    schedule = zip(source_weights, earliest_deadline_first(weights), strict=True)
    source_by_slot = {slot: source for source, slots in schedule for slot in slots}
    assert {row["slot"]: row["source"] for row in mix} == source_by_slot
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in mix)


@pytest.mark.parametrize("weights", [dict(a=0.5), dict(a=-1)])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        mix_sources(make_documents_df(spark, []), weights)


@pytest.mark.parametrize("weights", [[0.5], [-1.0], [None], [1.0, 1.0]])
def test_rejects_invalid_weights_dataframe(spark, weights):
    weights_df = spark.createDataFrame(
        [("a", weight) for weight in weights], "source string, weight double"
    )

    with pytest.raises(ValueError, match="weights"):
        mix_sources(make_documents_df(spark, []), weights_df)


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])

    assert collect_rows(mix_sources(docs_df, tempered_weights(docs_df))) == []
