import random
from collections import Counter

import pytest

from tellerlake.llm import substring_dedup
from tellerlake.llm.substring_dedup import remove_repeated_passages, window_lengths
from tests.llm.corpora import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    generate_words,
    collect_rows,
    split_words,
)


def brute_force(rows, window=50):
    """Yield (doc_id, n_words, n_removed, kept_text) for each row by indexing every window."""
    docs = [(row["doc_id"], split_words(row["text"])) for row in rows]
    min_id_by_window = {}
    for doc_id, words in sorted(doc for doc in docs if doc[0] is not None):
        for start in range(len(words) - window + 1):
            min_id_by_window.setdefault(" ".join(words[start : start + window]), doc_id)
    for doc_id, words in docs:
        removed_positions = set()
        for start in range(len(words) - window + 1) if doc_id is not None else ():
            if min_id_by_window[" ".join(words[start : start + window])] < doc_id:
                removed_positions.update(range(start, start + window))
        kept_text = " ".join(
            word for n, word in enumerate(words) if n not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_text


def collect_outcomes(result_df):
    return Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            " ".join(split_words(row["kept_text"])),
        )
        for row in collect_rows(result_df)
    )


def test_window_lengths_double_up_to_window_size():
    assert window_lengths(50, 2) == [13, 26, 50]
    assert window_lengths(50, 0) == [50]
    assert window_lengths(5, 9) == [1, 2, 4, 5]


def test_matches_brute_force_at_window_boundary_and_on_edge_cases(spark):
    shared_words = generate_words("shared", 130)
    other_words = generate_words("own", 60)
    rows = [
        make_document(-5, generate_words(1, 20) + shared_words),
        make_document(
            2, generate_words(2, 9) + shared_words[:49] + generate_words(3, 9)
        ),
        make_document(3, shared_words[80:]),
        make_document(4, shared_words[:60] + ["gap"] + shared_words[61:]),
        make_document(5, other_words + other_words),
        make_document(6, shared_words[70:] + shared_words[:70] + other_words),
        make_document(None, shared_words),
        make_document(9999, "and again " * 30),
        *make_edge_case_documents(),
    ]
    docs_df = make_documents_df(
        spark, rows, clashing=["spans", "passage", "n_words", "doc", "text_hash"]
    )

    result_df = remove_repeated_passages(docs_df)

    assert collect_outcomes(result_df) == Counter(brute_force(rows))
    assert {(row["spans"], row["doc"]) for row in collect_rows(result_df)} == {
        ("mine", "mine")
    }


@pytest.mark.parametrize(("window", "doublings"), [(9, 3), (12, 1)])
def test_matches_brute_force_with_two_word_vocabulary_and_many_buckets(
    spark, as_if_large, monkeypatch, window, doublings
):
    monkeypatch.setattr(substring_dedup, "TEXT_BYTES_PER_BUCKET", 500)
    monkeypatch.setattr(substring_dedup, "_TEXT_BYTES_PER_BATCH", 700)
    rng = random.Random(window)
    rows = [
        make_document(rng.randrange(70), rng.choices("ab", k=rng.randrange(60)))
        for _ in range(80)
    ]

    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), window, doublings
    )

    assert collect_outcomes(result_df) == Counter(brute_force(rows, window))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [make_document(1, "b c d"), make_document(2, " a\tb\nc  d e\n\nf ")]

    result = (
        remove_repeated_passages(make_documents_df(spark, rows), window=3)
        .filter("doc_id = 2")
        .first()
    )

    assert (result.kept_text, result.removed) == (" a\te\n\nf ", [(1, 4)])


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            make_document(1, generate_words(1, 99)),
            make_document(2, generate_words(2, 99)),
        ],
    ],
)
def test_removes_nothing_without_duplicate_candidates(spark, rows):
    assert collect_outcomes(
        remove_repeated_passages(make_documents_df(spark, rows))
    ) == Counter(brute_force(rows))
