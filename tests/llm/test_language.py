import zlib
from unittest.mock import Mock, patch

import numpy as np
import pytest

from tellerlake.llm import language
from tellerlake.llm.language import (
    LanguageModel,
    ProfileEncoder,
    identify_languages,
    learn_languages,
)
from tests.llm.corpora import (
    SYLLABLES,
    make_document,
    make_documents_df,
    make_edge_case_documents,
    generate_words,
    collect_rows,
)

TRAINING_DOCUMENTS = [
    make_document(n, generate_words(n, 80, lang), lang)
    for lang in SYLLABLES
    for n in range(8)
]


def reference_profile(encoder, text):
    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    letters = " ".join(["", *words, ""])
    vectors = encoder.letter_vectors(np.array([ord(char) for char in letters])).astype(
        int
    )
    profile = np.zeros(encoder.dimensions)
    for start in range(len(letters) - encoder.gram_length + 1):
        profile += np.prod(
            [np.roll(vectors[start + n], n) for n in range(encoder.gram_length)], 0
        )
    return profile


@pytest.mark.parametrize("gram_length", [2, 3, 5])
def test_profile_equals_sum_of_ngram_vectors(monkeypatch, gram_length):
    monkeypatch.setattr(language, "_GRAMS_PER_SLICE", 37)
    encoder = ProfileEncoder(dimensions=200, gram_length=gram_length)
    texts = [
        "Ab, ba!  ÄÖ 12 ст",
        "",
        "a",
        "...",
        " ".join(generate_words(1, 150)),
        "𝒜𝒷 漢字",
    ]

    expected = np.array([reference_profile(encoder, text) for text in texts])
    assert np.array_equal(encoder.profiles(texts), expected)
    assert np.array_equal(
        encoder.profiles(texts, together=True), [expected.sum(axis=0)]
    )


@pytest.mark.parametrize("gram_length", [1, 3, 5])
def test_profiles_match_reference_with_small_chunk_sizes(monkeypatch, gram_length):
    monkeypatch.setattr(language, "_GRAMS_PER_PIECE", 11, raising=False)
    monkeypatch.setattr(language, "_VECTORS_PER_PRODUCT", 7)
    monkeypatch.setattr(
        language, "window_hashes", Mock(side_effect=language.window_hashes)
    )
    encoder = ProfileEncoder(dimensions=200, gram_length=gram_length)
    texts = [
        "",
        "again " * 50,
        "".join(map(chr, range(1200))),
        "?",
        "again " * 50,
        "İ \u212a 漢",
    ]

    expected = np.array([reference_profile(encoder, text) for text in texts])
    assert np.array_equal(encoder.profiles(texts), expected)
    assert np.array_equal(
        encoder.profiles(texts, together=True), [expected.sum(axis=0)]
    )
    assert all(
        len(call.args[0]) < 11 + gram_length
        for call in language.window_hashes.mock_calls
    )


def test_predict_batches_by_script_and_preserves_input_order(monkeypatch):
    monkeypatch.setattr(language, "_TEXTS_PER_BLOCK", 4)
    texts = [
        " ".join(generate_words(n, 90 - 10 * n, lang))
        for n in range(8)
        for lang in ("en", "ru")
    ]
    encoder = ProfileEncoder()
    model = LanguageModel(
        encoder, ("en", "ru"), language._normalize_rows(encoder.profiles(texts[:2]))
    )
    all_texts = [*texts, *(row["text"] or "" for row in make_edge_case_documents())]

    assert list(model.predict(all_texts)) == [
        next(model.predict([text])) for text in all_texts
    ]

    original_profiles = ProfileEncoder.profiles
    with patch.object(
        ProfileEncoder, "profiles", autospec=True, side_effect=original_profiles
    ) as profiles_spy:
        assert [lang for lang, _ in model.predict(texts)] == ["en", "ru"] * 8
    scripts = [
        {text.isascii() for text in call.args[1]}
        for call in profiles_spy.call_args_list
    ]
    assert scripts == [{True}, {True}, {False}, {False}]


def test_prediction_uses_full_text_not_just_prefix(spark):
    mixed_doc = make_document(
        1, generate_words(50, 300, "en") + generate_words(51, 90_000, "ru"), lang="en"
    )
    model = learn_languages(make_documents_df(spark, TRAINING_DOCUMENTS))

    (row,) = collect_rows(
        identify_languages(make_documents_df(spark, [mixed_doc]), model)
    )

    assert row["lang_pred"] == "ru" and row["score"] > 0.9


def test_returns_prediction_for_all_edge_case_rows(spark):
    docs_df = make_documents_df(
        spark,
        TRAINING_DOCUMENTS + make_edge_case_documents(),
        clashing=["score", "lang_pred", "record"],
    )

    rows = collect_rows(identify_languages(docs_df, learn_languages(docs_df)))

    assert len(rows) == docs_df.count() and {row["record"] for row in rows} == {"mine"}
    for row in rows:
        has_letter = any(char.isalpha() for char in row["text"] or "")
        assert row["lang_pred"] in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row["score"] <= has_letter


def test_breaks_language_ties_alphabetically(spark):
    docs_df = make_documents_df(
        spark,
        [make_document(1, "same text", "zu"), make_document(2, "same text", "af")],
    )

    rows = collect_rows(identify_languages(docs_df, learn_languages(docs_df)))

    assert [row["lang_pred"] for row in rows] == ["af", "af"]


def test_predicts_undetermined_without_training_data(spark):
    model = learn_languages(make_documents_df(spark, []))

    assert collect_rows(identify_languages(make_documents_df(spark, []), model)) == []
    assert list(model.predict(["some text"])) == [("und", 0.0)]
