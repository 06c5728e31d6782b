"""Language identification with hyperdimensional profiles.

Each letter maps to a fixed random vector of +1 and -1. An n-gram is encoded by binding its letter
vectors: rotating each by its position and multiplying them element-wise. A text's profile bundles
(sums) its n-gram vectors, and a language's prototype bundles its training texts. The predicted
language is the one whose prototype has the highest cosine similarity to the text's profile. See
Joshi, Halseth and Kanerva, "Language geometry using random indexing", 2016.

Training shuffles one vector per language per task. Prediction requires no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.batches import (
    chunk_by_size,
    apply_arrow_udf,
    decode_texts,
    map_batches,
    text_bytes,
    with_struct_fields,
)
from tellerlake.llm.hashing import GOLDEN_GAMMA, mix64, window_hashes

UNDETERMINED = "und"
# Prototypes are serialized with every task. More labels than this are rejected as bad input.
MAX_LANGUAGES = 4096

_TEXTS_PER_BLOCK = 128
_GRAMS_PER_SLICE = 1 << 20
_VECTORS_PER_PRODUCT = 256
# Counting makes many passes over its input, so use chunks that fit in the CPU cache.
_GRAMS_PER_PIECE = 1 << 14
# Length of the text prefix inspected to batch texts with similar alphabets together.
_ALPHABET_CHARS = 256
_SPACE = ord(" ")
_LAST_ASCII = 0x7F


@dataclass(frozen=True)
class ProfileEncoder:
    """Encodes texts as profiles, ignoring case and collapsing runs of non-letters to one space."""

    dimensions: int = 2048
    gram_length: int = 3
    seed: int = 0

    def profiles(self, texts: Sequence[str], together: bool = False) -> np.ndarray:
        """Return one integer-valued profile row per text, or their sum if `together` is set."""
        code_points, text_ids = _extract_code_points(texts)
        profiles = np.zeros((1 if together else len(texts), self.dimensions))
        for start in range(0, len(code_points), _GRAMS_PER_SLICE):
            chunk = slice(start, start + _GRAMS_PER_SLICE + self.gram_length - 1)
            profiles += self._bundle(code_points[chunk], text_ids[chunk], len(profiles))
        return profiles

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Generate each letter's random vector, seeded by its code point to support any script."""
        seeds = mix64(
            (code_points.astype(np.uint64) << np.uint64(32)) + np.uint64(self.seed)
        )
        increments = (
            np.arange(-(-self.dimensions // 64), dtype=np.uint64) * GOLDEN_GAMMA
        )
        random_bytes = mix64(seeds[:, None] + increments).astype("<u8").view(np.uint8)
        return (
            np.unpackbits(random_bytes, axis=1, count=self.dimensions).view(np.int8) * 2
            - 1
        )

    def _bundle(
        self, code_points: np.ndarray, text_ids: np.ndarray, rows: int
    ) -> np.ndarray:
        """Sum the count-weighted n-gram vectors per row, encoding each distinct n-gram only once."""
        ngram_starts, ngram_ids, row_ids, counts = self._count(
            code_points, text_ids, rows
        )

        ngram_chars = code_points[ngram_starts[:, None] + np.arange(self.gram_length)]
        alphabet, ngram_chars = np.unique(ngram_chars, return_inverse=True)
        vectors = self.letter_vectors(alphabet)
        rotations = [
            np.roll(vectors, position, axis=1) for position in range(self.gram_length)
        ]
        profiles = np.zeros((rows, self.dimensions), np.float32)
        for offset in range(0, len(ngram_starts), _VECTORS_PER_PRODUCT):
            char_ids = ngram_chars[offset : offset + _VECTORS_PER_PRODUCT].T
            ngram_vectors = reduce(
                np.multiply, (rotated[ids] for rotated, ids in zip(rotations, char_ids))
            )
            chunk = slice(
                *np.searchsorted(ngram_ids, [offset, offset + len(ngram_vectors)])
            )
            flat_indices = (
                row_ids[chunk] * len(ngram_vectors) + ngram_ids[chunk] - offset
            )
            weights = np.bincount(
                flat_indices, counts[chunk], rows * len(ngram_vectors)
            ).reshape(rows, -1)
            row_range = slice(row_ids[chunk].min(), row_ids[chunk].max() + 1)
            profiles[row_range] += weights[row_range].astype(
                np.float32
            ) @ ngram_vectors.astype(np.float32)
        return profiles

    def _count(
        self, code_points: np.ndarray, text_ids: np.ndarray, rows: int
    ) -> tuple[np.ndarray, ...]:
        """Return one offset per distinct n-gram, and (n-gram, row, count) arrays sorted by n-gram.

        N-gram ids follow order of first appearance, so earlier rows never contain later ids. A row
        that spans several chunks has a separate count from each.
        """
        hashes, starts, counts = map(
            np.concatenate, zip(*self._pieces(code_points, text_ids, rows))
        )
        ngram_ids, unique_hashes = pd.factorize(hashes, size_hint=_GRAMS_PER_PIECE)
        ngram_starts = np.empty(len(unique_hashes), np.int64)
        ngram_starts[ngram_ids] = starts
        order = np.argsort(ngram_ids)
        return (
            ngram_starts,
            ngram_ids[order],
            text_ids[starts[order]] % rows,
            counts[order],
        )

    def _pieces(
        self, code_points: np.ndarray, text_ids: np.ndarray, rows: int
    ) -> Iterator[tuple]:
        """Yield, per chunk, the hash, one offset and the count of each row's distinct n-grams."""
        for offset in range(0, len(code_points), _GRAMS_PER_PIECE):
            chunk = slice(offset, offset + _GRAMS_PER_PIECE + self.gram_length - 1)
            hashes = window_hashes(
                code_points[chunk].astype(np.uint64), self.gram_length
            )
            start_text_ids = text_ids[chunk][: len(hashes)]
            starts = np.flatnonzero(
                start_text_ids == text_ids[chunk][self.gram_length - 1 :]
            )
            keys = hashes + start_text_ids.astype(np.uint64) if rows > 1 else hashes
            key_ids, unique_keys = pd.factorize(keys[starts])
            ngram_starts = np.empty(len(unique_keys), np.int64)
            ngram_starts[key_ids] = starts
            yield hashes[ngram_starts], offset + ngram_starts, np.bincount(key_ids)


def _extract_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all normalized, space-padded texts, and the text index of each."""
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in padded]
    )
    is_letter = (code_points >= ord("a")) & (code_points <= ord("z"))
    np.strings.isalpha(
        code_points.view("<U1"), out=is_letter, where=code_points > _LAST_ASCII
    )
    keep_mask = is_letter | np.append(
        True, is_letter[:-1] | (text_ids[1:] != text_ids[:-1])
    )
    return np.maximum(code_points * is_letter, _SPACE)[keep_mask], text_ids[keep_mask]


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in alphabetical order, with their prototypes as L2-normalized rows."""

    encoder: ProfileEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: Sequence[str]) -> Iterator[tuple[str, float]]:
        """Return the nearest language and its cosine similarity for each text."""
        predictions = [(UNDETERMINED, 0.0)] * len(texts)
        for batch in _batch_similar_texts(texts):
            profiles = _normalize_rows(self.encoder.profiles([texts[i] for i in batch]))
            for i, profile in zip(batch, profiles, strict=True):
                if self.languages and any(map(str.isalpha, texts[i])):
                    similarities = self.prototypes @ profile
                    score = min(max(float(similarities.max()), 0.0), 1.0)
                    predictions[i] = self.languages[similarities.argmax()], score
        return iter(predictions)


def _batch_similar_texts(texts: Sequence[str]) -> Iterator[list[int]]:
    """Yield batches of text indices that are cheap to encode. Batching never affects results.

    A text's encoding cost includes the n-grams of all earlier texts in its batch. Texts are grouped
    by their highest letter, which separates scripts and accents, and sorted shortest first per batch.
    """
    alphabets = (filter(str.isalpha, set(text[:_ALPHABET_CHARS])) for text in texts)
    max_letters = [max(alphabet, default="") for alphabet in alphabets]
    sorted_indices = sorted(range(len(texts)), key=max_letters.__getitem__)
    for batch in chunk_by_size(sorted_indices, lambda _: 1, _TEXTS_PER_BLOCK):
        yield sorted(batch, key=lambda i: len(texts[i]))


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def learn_languages(
    labelled_docs: DataFrame, encoder: ProfileEncoder = ProfileEncoder()
) -> LanguageModel:
    """Train one prototype per `lang` by summing the profiles of its full `text` values.

    Rows with a null `lang` or no letters contribute nothing; duplicate rows count each time.
    """

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        sums = defaultdict(lambda: np.zeros(encoder.dimensions))
        for batch in batches:
            texts_by_lang = defaultdict(list)
            for lang, text in zip(
                batch["lang"].to_pylist(), decode_texts(batch["text"]), strict=True
            ):
                texts_by_lang[lang].append(text)
            for lang in texts_by_lang:
                for chunk in chunk_by_size(
                    texts_by_lang[lang], lambda _: 1, _TEXTS_PER_BLOCK
                ):
                    sums[lang] += encoder.profiles(chunk, together=True)[0]
        for lang, total in sums.items():
            nonzero_dims = np.flatnonzero(total)
            yield [lang] * len(nonzero_dims), nonzero_dims, total[nonzero_dims].astype(
                np.int64
            )

    training_docs = labelled_docs.select(
        F.col("lang").cast("string"), text_bytes().alias("text")
    ).dropna()
    partial_sums = map_batches(
        training_docs, sum_profiles, "lang string, place long, total long"
    )
    max_rows = MAX_LANGUAGES * encoder.dimensions
    totals = (
        partial_sums.groupBy("lang", "place")
        .agg(F.sum("total").alias("total"))
        .limit(max_rows + 1)
    )
    totals = totals.toArrow()
    language_ids, languages = pd.factorize(totals["lang"].to_numpy(), sort=True)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    prototypes = np.zeros((len(languages), encoder.dimensions))
    prototypes[language_ids, totals["place"].to_numpy()] = totals["total"].to_numpy()
    return LanguageModel(encoder, tuple(languages), _normalize_rows(prototypes))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, predicted from the full `text` only, and its cosine `score` in [0, 1].

    Texts that are null or have no letters get `und` and 0, as do all texts if the model has no
    languages. Ties are broken alphabetically. All rows are preserved, including duplicates, and
    existing `lang_pred` and `score` columns are overwritten.
    """
    prediction = apply_arrow_udf(
        docs.sparkSession,
        lambda texts: list(model.predict(decode_texts(texts))),
        "lang_pred string, score double",
        text_bytes(),
    )
    return with_struct_fields(docs, prediction)
