"""Score document quality by co-training classifiers on two feature views.

The content classifier uses word and character features. The metadata classifier uses only source,
language, size and layout. In each round, both score all unlabelled documents, and each is trained
on the other's high-confidence pseudo-labels. Both are calibrated on held-out labels, and a final
model blends their outputs into one probability. See Blum and Mitchell,
"Combining labeled and unlabeled data with co-training", 1998.

Text is read once and never shuffled. Only training uses samples, and their size is bounded.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.batches import (
    apply_arrow_udf,
    flatten_lists,
    text_bytes,
    with_struct_fields,
)
from tellerlake.llm.hashing import window_hashes, hash_words
from tellerlake.llm.logistic import Logistic, fit_logistic, sigmoid
from tellerlake.operators.joins import broadcast_if_small
from tellerlake.sources.scratch import stash, workspace

_WORD_BUCKETS = 128
_METADATA_BUCKETS = 128
# Byte classes for frequency features: each punctuation mark, plus four broad classes.
_BYTE_CLASSES = [
    *([ord(char)] for char in punctuation),
    *(
        list(characters.encode())
        for characters in (ascii_lowercase, ascii_uppercase, digits)
    ),
    list(range(128, 256)),
]
_IN_CLASS = np.array(
    [np.isin(range(256), byte_class) for byte_class in _BYTE_CLASSES], float
)
_WIDTHS = {
    "content": _WORD_BUCKETS + len(_BYTE_CLASSES) + 4,
    "metadata": _METADATA_BUCKETS + 6,
}
_OTHER_VIEW = {"content": "metadata", "metadata": "content"}


@dataclass(frozen=True)
class CoTraining:
    """Co-training hyperparameters.

    At most `max_labelled` labelled documents are used, with a quarter held out for calibration.
    Per round, each view pseudo-labels at most `pseudo_labels` documents for the other, sampled
    uniformly from predictions that meet the `confidence` threshold. Each pseudo-label has a sample
    weight of `pseudo_weight` relative to a true label.
    """

    max_labelled: int = 20_000
    rounds: int = 3
    pseudo_labels: int = 2_000
    confidence: float = 0.95
    pseudo_weight: float = 0.25


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view classifiers, their blending model and pseudo-label counts per view."""

    views: dict[str, Logistic]
    blend: Logistic
    pseudo_labels: dict[str, int]

    def probabilities(self, content: pa.Array, metadata: pa.Array) -> list[tuple]:
        """Return the (content, metadata, blended) probabilities for each document."""
        log_odds = _view_log_odds(
            self.views, {"content": content, "metadata": metadata}
        )
        probs = sigmoid(np.column_stack([log_odds, self.blend.log_odds(log_odds)]))
        return list(map(tuple, probs.tolist()))


def content_features(text: bytes) -> np.ndarray:
    """Compute hashed word and byte class frequencies, word repetition rates and word length."""
    word_hashes = hash_words(text)
    word_count = max(len(word_hashes), 1)
    bucket_counts = np.bincount(
        (word_hashes % _WORD_BUCKETS).astype(np.int64), minlength=_WORD_BUCKETS
    )
    class_counts = _IN_CLASS @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    hash_sequences = [
        word_hashes,
        np.sort(word_hashes),
        np.sort(window_hashes(word_hashes, 3)),
    ]
    repeat_rates = [
        np.count_nonzero(hashes[1:] == hashes[:-1]) / word_count
        for hashes in hash_sequences
    ]
    class_features = np.sqrt(class_counts / max(len(text), 1))
    word_length = np.log1p(class_counts.sum() / word_count)
    # Scale up the few summary features so the L2 penalty shrinks them less than the word buckets.
    summary = np.append(8 * np.append(class_features, repeat_rates), word_length)
    return np.append(np.sqrt(bucket_counts / word_count), summary)


def metadata_features(source: str | None, lang: str | None, text: bytes) -> np.ndarray:
    """Compute hashed source and language features, plus size, compression and layout features."""
    size = len(text) + 1
    line_count = text.count(b"\n") + 1
    word_count = text.count(b" ") + 1
    compressed_size = len(zlib.compress(text, 1))
    compression_bin = size.bit_length(), int(4 * np.log2(compressed_size / size))
    word_length_bin = int(8 * np.log2(size / word_count))
    bucket_counts = np.zeros(_METADATA_BUCKETS)
    for seed, value in enumerate((source, lang, compression_bin, word_length_bin)):
        bucket_counts[
            xxhash.xxh3_64_intdigest(repr(value).encode(), seed) % _METADATA_BUCKETS
        ] += 1
    log_sizes = np.log(
        [size, compressed_size / size, line_count, size / line_count, size / word_count]
    )
    return np.concatenate([bucket_counts, 2 * log_sizes, [log_sizes[0] ** 2 / 8]])


def score_quality(
    docs: DataFrame, labels: DataFrame, settings: CoTraining = CoTraining()
) -> tuple[DataFrame, QualityModel]:
    """Co-train a quality model and score every document in `docs`.

    `labels` provides a binary `quality` (0 or 1) for a subset of ids. Returns the scores and the
    model. The scores have one row per input row, with `doc_id` and three probabilities of high
    quality: `content_score`, `metadata_score` and the blended `score`. Other columns are ignored.

    Null text is treated as empty, and a null `source` or `lang` as its own category. Rows with a
    null id, or with null or conflicting labels, are unlabelled. With no labels, every score is 0.5;
    with labels from only one class, every score is biased towards that class.
    """
    with workspace(docs.sparkSession) as scratch:
        valid_labels = scratch.keep(
            labels.selectExpr("doc_id", "int(quality) AS label")
            .filter("doc_id IS NOT NULL AND label IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.avg("label").alias("label"))
            .filter("label IN (0, 1)")
        )
        features = scratch.keep(_with_labels(_extract_features(docs), valid_labels))
        model = _co_train(features, settings)
        scores = with_struct_fields(features, _predict_scores(features, model))
        return (
            stash(scores.select("doc_id", "content_score", "metadata_score", "score")),
            model,
        )


def _extract_features(docs: DataFrame) -> DataFrame:
    def featurize_batch(
        texts: pa.Array, sources: pa.Array, langs: pa.Array
    ) -> list[tuple]:
        rows = zip(
            texts.to_pylist(), sources.to_pylist(), langs.to_pylist(), strict=True
        )
        return [
            (
                np.float32(content_features(text)),
                np.float32(metadata_features(source, lang, text)),
            )
            for text, source, lang in rows
        ]

    inputs = text_bytes(), F.col("source").cast("string"), F.col("lang").cast("string")
    schema = "content array<float>, metadata array<float>"
    features = with_struct_fields(
        docs, apply_arrow_udf(docs.sparkSession, featurize_batch, schema, *inputs)
    )
    return features.select(
        "doc_id", *_WIDTHS, F.xxhash64(text_bytes()).alias("text_hash")
    )


def _with_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join labels on `doc_id`. Null ids never match; salting by text hash avoids skew."""
    salt = F.when(F.col("doc_id").isNull(), F.col("text_hash")).otherwise(0)
    labels = broadcast_if_small(labels).withColumn("scatter", F.col("doc_id") * 0)
    return features.withColumn("scatter", salt).join(
        labels, ["doc_id", "scatter"], "left"
    )


def _predict_scores(features: DataFrame, model: QualityModel) -> Column:
    schema = "content_score double, metadata_score double, score double"
    return apply_arrow_udf(features.sparkSession, model.probabilities, schema, *_WIDTHS)


def _co_train(features: DataFrame, settings: CoTraining) -> QualityModel:
    labelled = features.filter("label IS NOT NULL")
    sample = _sample_by_hash(labelled, labelled.count(), settings.max_labelled, seed=0)
    # Split by text hash so duplicates of training documents cannot leak into the calibration set.
    is_holdout = sample["text_hash"].to_numpy() % 4 == 0
    training = sample.filter(~is_holdout)
    calibration = sample.filter(is_holdout)

    pseudo_labelled: dict[str, list[pa.Table]] = {view: [] for view in _WIDTHS}
    fit_model = partial(
        _fit_quality_model,
        training,
        calibration,
        pseudo_labelled,
        settings.pseudo_weight,
    )
    model = fit_model()
    for round_num in range(1, settings.rounds + 1):
        scored = with_struct_fields(
            features.filter("label IS NULL"), _predict_scores(features, model)
        )
        is_confident = {
            view: F.abs(F.col(f"{view}_score") - 0.5) >= settings.confidence - 0.5
            for view in _WIDTHS
        }
        counts = scored.select(
            *(F.count_if(is_confident[view]).alias(view) for view in _WIDTHS)
        ).first()
        for view, other_view in _OTHER_VIEW.items():
            confident = scored.filter(is_confident[view]).withColumn(
                "label", F.round(f"{view}_score")
            )
            pseudo_labelled[other_view].append(
                _sample_by_hash(
                    confident, counts[view], settings.pseudo_labels, seed=round_num
                )
            )
        model = fit_model()
    return model


def _sample_by_hash(rows: DataFrame, count: int, size: int, seed: int) -> pa.Table:
    """Collect the `size` rows with the lowest hashes, out of `count` rows in total.

    Pre-filtering on the hash keeps the data transferred to roughly `size` rows.
    """
    hash_fraction = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "text_hash"), F.lit(1 << 62)
    ) / (1 << 62)
    candidates = rows.filter(hash_fraction * count <= 1.1 * size + 100)
    return (
        candidates.orderBy(hash_fraction)
        .limit(size)
        .select(*_WIDTHS, "label", "text_hash")
        .toArrow()
    )


def _fit_quality_model(
    fitting: pa.Table,
    calibration: pa.Table,
    taught: dict[str, list[pa.Table]],
    weight: float,
) -> QualityModel:
    """Fit a classifier per view, then calibrate and blend them.

    `fitting` is the labelled training set. `taught` holds each view's pseudo-labelled batches, and
    `weight` is their sample weight.
    """
    if len(set(calibration["label"].to_pylist())) < 2:
        calibration = pa.concat_tables([calibration, fitting])
    calibration_labels = calibration["label"].to_numpy()
    classifiers = {}
    for view, pseudo_batches in taught.items():
        features = np.concatenate(
            [
                _to_feature_matrix(batch[view], view)
                for batch in (fitting, *pseudo_batches)
            ]
        )
        labels = np.concatenate(
            [batch["label"].to_numpy() for batch in (fitting, *pseudo_batches)]
        )
        sample_weights = np.where(np.arange(len(labels)) < len(fitting), 1.0, weight)
        base_model = fit_logistic(features, labels, sample_weights)
        log_odds = base_model.log_odds(_to_feature_matrix(calibration[view], view))
        classifiers[view] = base_model.then(
            fit_logistic(log_odds[:, None], calibration_labels)
        )
    blend = fit_logistic(_view_log_odds(classifiers, calibration), calibration_labels)
    return QualityModel(
        classifiers, blend, {view: sum(map(len, taught[view])) for view in taught}
    )


def _view_log_odds(
    classifiers: dict[str, Logistic], features: pa.Table | dict
) -> np.ndarray:
    return np.column_stack(
        [
            classifiers[view].log_odds(_to_feature_matrix(features[view], view))
            for view in _WIDTHS
        ]
    )


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    return flatten_lists(features).astype(np.float64).reshape(-1, _WIDTHS[view])
