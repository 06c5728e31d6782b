from collections import Counter

import numpy as np
import pytest
from tellerlake.llm.host_rules import apply_host_rules, fit_prior
from tests.llm.corpora import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    generate_words,
    collect_rows,
    split_words,
)


def brute_force(row):
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + i
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    return (
        row["doc_id"],
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def make_host_documents(source, n_passing, n_failing):
    texts = [generate_words(n, 60) for n in range(n_passing)] + [
        "too short"
    ] * n_failing
    return [make_document(n, text, source=source) for n, text in enumerate(texts)]


def test_counts_match_brute_force_at_thresholds_and_on_edge_cases(spark):
    repeated_words = generate_words("twice", 15)
    texts = [
        generate_words(1, 49),
        generate_words(1, 50),
        repeated_words + generate_words(2, 30) + repeated_words,
        repeated_words + generate_words(2, 29) + repeated_words,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\n\n \nx\nx \n \nx\r\ny\nx",
        "#*$%&|<> <b>&amp;</b>",
    ]
    rows = [
        make_document(n, text) for n, text in enumerate(texts)
    ] + make_edge_case_documents()

    result_df = apply_host_rules(
        make_documents_df(spark, rows, clashing=["host", "words", "kept", "members"])
    )

    assert Counter(row[:7] for row in result_df.collect()) == Counter(
        map(brute_force, rows)
    )
    assert [brute_force(row)[-1] for row in rows[:4]] == [True, False, False, True]


def test_rejects_all_pages_from_failing_host_unless_host_is_small(spark, as_if_large):
    typical_rows = [
        row for n in range(12) for row in make_host_documents(f"site{n}.example", 18, 2)
    ]
    spam_rows = make_host_documents(
        "https://WWW.farm.example/a?b", 2, 20
    ) + make_host_documents("farm.example", 2, 16)
    rows = (
        typical_rows
        + spam_rows
        + make_host_documents("new.example", 1, 2)
        + make_host_documents(None, 1, 30)
    )

    result = collect_rows(apply_host_rules(make_documents_df(spark, rows)))

    kept_counts = Counter(row["host"] for row in result if row["kept"])
    rates = {row["host"]: row["host_failure_rate"] for row in result}
    assert len(result) == len(rows)
    assert (kept_counts["site0.example"], kept_counts["farm.example"]) == (18, 0)
    assert kept_counts["new.example"] == kept_counts[None] == 1
    assert (
        0.1
        < rates["site0.example"]
        < rates["new.example"]
        < 0.6
        < rates["farm.example"]
        < 0.9
    )


def test_fit_prior_recovers_parameters_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 5000)
    failures = rng.binomial(sizes, rng.beta(2, 6, 5000))
    hosts_df = spark.createDataFrame(
        zip(sizes.tolist(), failures.tolist()), ["members", "failures"]
    )

    assert fit_prior(hosts_df) == pytest.approx((2 / 8, 1 / 9), abs=0.01)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(apply_host_rules(make_documents_df(spark, []))) == []
