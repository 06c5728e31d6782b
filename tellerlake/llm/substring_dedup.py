"""Cross-document substring deduplication using window-length doubling.

A window can only repeat if all shorter windows inside it do. The first level therefore checks every
short window in the corpus and keeps the spans in which all windows repeat. Each subsequent level
doubles the window length and searches only those spans, until no candidates remain or the full
length is reached. Longer duplicates need no further level, as full windows cover them. See Karp,
Miller and Rosenberg, "Rapid identification of repeated patterns", 1972.

Windows are shuffled as hashes, packed into one row of arrays per text batch and bucket. Short
windows only generate candidates, so 32-bit hashes suffice. Full windows match if their 64-bit
hashes and independently hashed buckets match, giving a collision probability of about 1e-13 per
window at any scale. To limit skew, a window shared by many documents is sent to its hash bucket
from only one document per batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.batches import (
    chunk_by_size,
    apply_arrow_udf,
    flatten_lists,
    unique_column_name,
    map_batches,
    map_groups,
    to_list_array,
    text_bytes,
    with_struct_fields,
)
from tellerlake.llm.hashing import hash_windows, mix64, hash_words
from tellerlake.operators.joins import broadcast_if_small
from tellerlake.sources.scratch import stash, workspace

# Target text size per bucket, and thus per task. It yields at most half as many windows as bytes.
TEXT_BYTES_PER_BUCKET = 4 * 1024 * 1024
_TEXT_BYTES_PER_BATCH = 4 * 1024 * 1024

_SPANS = "array<struct<begin int, end int>>"


def window_lengths(window: int, doublings: int) -> list[int]:
    """Return the window length for each level, capped at `window`, e.g. 13, 26, 50."""
    min_length = -(-window // 2**doublings)
    return sorted(
        {min(min_length * 2**level, window) for level in range(doublings + 1)}
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, doublings: int = 2
) -> DataFrame:
    """Remove every run of `window` words that also occurs in a document with a lower `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Matching uses the original input, and
    duplicates within a single document are kept. Adds `n_words`, `n_removed`, `removed` (word index
    ranges) and `kept_text` (the remaining text, otherwise unchanged). Existing columns with these
    names are replaced. `doublings` affects only performance.

    All rows are preserved, and null text is treated as empty. Rows with equal IDs are not
    deduplicated against each other, and rows with a null ID are excluded from matching.
    """
    texts = docs.select(
        F.struct("*").alias("doc"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_bytes()).alias("text_hash"),
        text_bytes().alias("text"),
    )
    duplicates = _find_duplicate_spans(
        texts.drop("doc"), window_lengths(window, doublings)
    )
    joined = texts.drop("text").join(
        broadcast_if_small(duplicates), ["doc_id", "text_hash"], "left"
    )
    spans_col = unique_column_name(docs, "spans")
    result_col = apply_arrow_udf(
        docs.sparkSession,
        lambda texts, spans: list(
            map(_remove_spans, texts.to_pylist(), spans.to_pylist())
        ),
        f"n_words long, n_removed long, removed {_SPANS}, kept_text binary",
        text_bytes(),
        F.col(spans_col),
    )
    cleaned = with_struct_fields(
        joined.select("doc.*", F.col("spans").alias(spans_col)), result_col
    ).drop(spans_col)
    return cleaned.withColumn("kept_text", F.col("kept_text").cast("string"))


def _find_duplicate_spans(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Return word `spans` duplicated from earlier documents, per `doc_id` and `text_hash`.

    A passage is a substring that starts `offset` words into its document. Initially each passage is
    a whole text keyed by `doc_id`; duplicate IDs only produce extra candidates for those texts.
    """
    window = lengths[-1]
    passages = texts.dropna(subset="doc_id").selectExpr(
        "*", "doc_id AS passage", "0 AS offset"
    )
    with workspace(texts.sparkSession) as scratch:
        for length in lengths[:-1]:
            matches = scratch.keep(
                _find_repeated_spans_at_level(passages, length, window)
            )
            passages, num_candidates = scratch.keep_counted(
                _extract_passages(passages.join(broadcast_if_small(matches), "passage"))
            )
            if not num_candidates:
                empty_df = texts.limit(0).withColumn("spans", F.lit(None).cast(_SPANS))
                return empty_df.drop("text")

        matches = passages.join(
            _find_repeated_spans_at_level(passages, window, window), "passage"
        )
        doc_spans_sql = "transform(spans, s -> struct(s.begin + offset AS begin, s.end + offset AS end))"
        spans = F.sort_array(F.flatten(F.collect_list(F.expr(doc_spans_sql))))
        return stash(matches.groupBy("doc_id", "text_hash").agg(spans.alias("spans")))


def _find_repeated_spans_at_level(
    passages: DataFrame, length: int, window: int
) -> DataFrame:
    """Return each passage's `spans` of at least `window` words whose `length`-word windows all repeat.

    At the final level, a window repeats if it occurs in an earlier document. At lower levels, any
    other passage counts, because the first occurrence must also remain a candidate.
    """
    total_bytes = passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total_bytes // TEXT_BYTES_PER_BUCKET + 1
    is_last = length == window
    position_schema = "bucket long, passage array<long>, start array<int>"
    key_schema = (
        "name array<long>, doc_id array<long>" if is_last else "name array<int>"
    )

    bucketed_windows = map_batches(
        passages.select("passage", "doc_id", "text"),
        partial(_partition_windows, length, is_last, buckets),
        f"{position_schema}, repeats array<boolean>, {key_schema}",
    )
    repeated_windows = map_groups(
        bucketed_windows,
        ["bucket"],
        partial(_find_repeated_windows, is_last, buckets),
        position_schema,
    )
    merge_windows = partial(_merge_windows_into_spans, length, window)
    return map_groups(
        repeated_windows, ["bucket"], merge_windows, f"passage long, spans {_SPANS}"
    )


def _partition_windows(
    length: int, is_last: bool, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Bucket each window by its hash, or by passage if its batch already proves it a duplicate."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for chunk in chunk_by_size(
        rows, lambda row: len(row[2]) + 64, _TEXT_BYTES_PER_BATCH
    ):
        passages, doc_ids, texts = zip(*chunk, strict=True)
        word_hashes = [hash_words(text) for text in texts]
        text_index, start, hashes = hash_windows(word_hashes, length)
        passage = np.array(passages)[text_index]
        doc_id = np.array(doc_ids)[text_index]
        if is_last:
            key_columns = [
                hash_windows(word_hashes, length, seed=1).hash.view(np.int64),
                doc_id,
            ]
            has_earlier = is_repeated = _flag_other_owners(key_columns[0], doc_id)[0]
        else:
            key_columns = [(hashes >> np.uint64(32)).astype(np.int32)]
            has_earlier, is_repeated = _flag_other_owners(hashes, passage)
        partition_key = np.where(
            has_earlier, mix64(passage.view(np.uint64)), hashes & 0xFFFFFFFF
        )
        yield _group_by_bucket(
            partition_key % buckets, passage, start, is_repeated, *key_columns
        )


def _find_repeated_windows(is_last: bool, buckets: int, parcels: pa.Table) -> list:
    """Find the repeated windows in a bucket and rebucket them by passage."""
    passage = flatten_lists(parcels["passage"])
    start = flatten_lists(parcels["start"])
    owner_ids = flatten_lists(parcels["doc_id"]) if is_last else passage
    has_earlier, has_other = _flag_other_owners(
        flatten_lists(parcels["name"]), owner_ids
    )
    is_repeated = flatten_lists(parcels["repeats"]) | (
        has_earlier if is_last else has_other
    )
    passage = passage[is_repeated]
    start = start[is_repeated]
    return _group_by_bucket(mix64(passage.view(np.uint64)) % buckets, passage, start)


def _flag_other_owners(
    hashes: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each hash occurs with a lower owner ID, and with any other ID."""
    group_ids, unique_hashes = pd.factorize(hashes)
    min_owner_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_owner_ids, group_ids, holders)
    has_earlier = holders > min_owner_ids[group_ids]
    is_shared = np.zeros(len(unique_hashes), bool)
    is_shared[group_ids[has_earlier]] = True
    return has_earlier, is_shared[group_ids]


def _group_by_bucket(buckets: np.ndarray, *columns: np.ndarray) -> list:
    """Return one row per bucket, with each column's values collected into an array."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int64)
    offsets = np.flatnonzero(np.diff(buckets, prepend=-1))
    lengths = np.diff(offsets, append=len(order))
    return [
        buckets[offsets],
        *(to_list_array(column[order], lengths) for column in columns),
    ]


def _merge_windows_into_spans(length: int, window: int, parcels: pa.Table) -> tuple:
    """Merge consecutive repeated windows into spans, keeping those of at least `window` words."""
    passage = flatten_lists(parcels["passage"])
    start = flatten_lists(parcels["start"])
    order = np.lexsort((start, passage))
    passage, start = passage[order], start[order]
    is_boundary = (passage[1:] != passage[:-1]) | (np.diff(start) > 1)
    is_span_start = np.append(True, is_boundary)
    is_span_end = np.append(is_boundary, True)
    begin = start[is_span_start]
    end = start[is_span_end] + length
    is_long_enough = end - begin >= window
    passages, counts = np.unique(
        passage[is_span_start][is_long_enough], return_counts=True
    )
    spans = pa.StructArray.from_arrays(
        [begin[is_long_enough], end[is_long_enough]], ["begin", "end"]
    )
    return passages, to_list_array(spans, counts)


def _extract_passages(passages_with_spans: DataFrame) -> DataFrame:
    """Extract each of a passage's `spans` as a new passage for the next level."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            records = []
            for row in batch.to_pylist():
                words = row["text"].split()
                for span in row["spans"]:
                    text = b" ".join(words[span["begin"] : span["end"]])
                    offset = row["offset"] + span["begin"]
                    records.append((row["doc_id"], row["text_hash"], offset, text))
            yield zip(*records, strict=True)

    passages = map_batches(
        passages_with_spans,
        extract_spans,
        "doc_id long, text_hash long, offset int, text binary",
    )
    return passages.withColumn("passage", F.monotonically_increasing_id())


def _remove_spans(
    text: bytes, spans: list[dict] | None
) -> tuple[int, int, list, bytes]:
    """Remove sorted `spans` and return (word count, removed count, merged ranges, remaining text)."""
    if not spans:
        return len(text.split()), 0, [], text
    merged = [(spans[0]["begin"], spans[0]["end"])]
    for span in spans[1:]:
        if span["begin"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["end"])
        else:
            merged.append((span["begin"], span["end"]))
    word_offsets = [*(word.start() for word in re.finditer(rb"\S+", text)), len(text)]
    bounds = [0, *(word_offsets[index] for span in merged for index in span), len(text)]
    kept_text = b"".join(
        text[begin:end] for begin, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return (
        len(word_offsets) - 1,
        sum(end - begin for begin, end in merged),
        merged,
        kept_text,
    )
