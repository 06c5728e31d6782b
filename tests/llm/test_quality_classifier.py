import numpy as np
import pyarrow.parquet as pq
import pytest
from tellerlake.llm.logistic import fit_logistic, sigmoid
from tellerlake.llm.quality_classifier import CoTraining, score_quality
from tests.llm.corpora import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    generate_words,
    collect_rows,
)

ONE_ROUND = CoTraining(rounds=1)


def make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, quality int")


def generate_spam(seed, suffix):
    return [word + suffix for word in generate_words(seed, 60)]


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(3, 1, (20_000, 2))
    labels = rng.random(20_000) < sigmoid(features @ [2, -1] - 2)

    model = fit_logistic(features, labels)

    assert [*model.weights, model.bias] == pytest.approx([2, -1, -2], abs=0.15)


def test_co_training_learns_unlabelled_spam_from_pseudo_labels(spark):
    good_docs = [
        make_document(n, generate_words(n, 60), source="library") for n in range(600)
    ]
    known_spam = [
        make_document(1000 + n, generate_spam(n, "$$$"), source="farm")
        for n in range(300)
    ]
    new_spam = [
        make_document(2000 + n, generate_spam(-n, "###"), source="farm")
        for n in range(300)
    ]
    docs_df = make_documents_df(spark, good_docs + known_spam + new_spam)
    labels_df = make_labels_df(
        spark,
        [
            (row["doc_id"], int(row in good_docs))
            for row in good_docs[:300] + known_spam
        ],
    )

    def get_new_spam_content_score(rounds):
        scores_df, model = score_quality(docs_df, labels_df, CoTraining(rounds=rounds))
        assert (model.pseudo_labels["content"] > 0) == (rounds > 0)
        return (
            scores_df.filter("doc_id >= 2000")
            .selectExpr("avg(content_score)")
            .first()[0]
        )

    assert get_new_spam_content_score(rounds=0) > 0.5
    assert get_new_spam_content_score(rounds=2) < 0.2


def test_scores_all_rows_with_edge_case_documents_and_labels(spark, as_if_large):
    rows = [
        make_document(n, generate_words(n, 60) if n % 2 else generate_spam(n, "$$$"))
        for n in range(60)
    ]
    docs_df = make_documents_df(
        spark,
        rows + make_edge_case_documents(),
        clashing=["score", "label", "content", "quality"],
    )
    edge_case_labels = [
        (None, 1),
        (9000, None),
        (9001, 0),
        (9001, 1),
        (9002, 7),
        (123456, 0),
        (1, 1),
    ]
    labels_df = make_labels_df(
        spark, [(n, n % 2) for n in range(40)] + edge_case_labels
    )

    scores_df, _ = score_quality(docs_df, labels_df, ONE_ROUND)

    scored_rows = collect_rows(scores_df)
    assert len(scored_rows) == docs_df.count() and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )
    unlabelled_rows = [row for row in scored_rows if row["doc_id"] in range(40, 60)]
    assert all(round(row["score"]) == row["doc_id"] % 2 for row in unlabelled_rows)


@pytest.mark.parametrize(
    ("known", "low", "high"), [([], 0.5, 0.5), ([(0, 1), (1, 1)], 0.7, 1)]
)
def test_handles_empty_or_single_class_labels(spark, known, low, high):
    docs_df = make_documents_df(
        spark, [make_document(n, generate_words(n, 60)) for n in range(5)]
    )

    scores_df, _ = score_quality(docs_df, make_labels_df(spark, known), ONE_ROUND)

    assert [low <= row["score"] <= high for row in collect_rows(scores_df)] == [
        True
    ] * 5


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            score_quality(
                make_documents_df(spark, []), make_labels_df(spark, [(1, 1)]), ONE_ROUND
            )[0]
        )
        == []
    )
