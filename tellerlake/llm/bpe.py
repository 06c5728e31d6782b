"""Byte-level BPE tokenization of a corpus with an existing vocabulary.

Texts are pre-tokenized into words with a regex, and Spark counts word frequencies over the corpus.
Merges are then applied to batches of words: an inverted index stores the positions of each token
pair, merges run in rank order, and each merge updates only its two neighbours.

A bounded number of frequent words are encoded once and broadcast as a lookup table. Rare words gain
nothing from the broadcast, so each task encodes them locally with the same algorithm. As a result,
texts are read twice but never shuffled.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from heapq import heappop, heappush
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.llm.batches import (
    chunk_by_size,
    apply_arrow_udf,
    flatten_lists,
    map_batches,
    to_list_array,
    text_bytes,
)
from tellerlake.sources.scratch import staged

# The pre-tokenization pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Mask of the possible leading bytes of a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(range(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Size limits for the broadcast table. They affect where a word is encoded, never its token ids.
SHARED_WORDS = 1 << 19
SHARED_WORD_BYTES = 32

# Words are merged in chunks of about this size so that the index fits in the CPU cache.
_BYTES_PER_REPLAY = 1 << 16
_NONE = -1


class Vocabulary:
    """A mapping from token bytes to merge rank, which is also the token id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Read a local `.tiktoken` file, where each line is a base64 token, a space and its rank."""
    entries = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, _, rank in entries}
    )


def apply_merges(words: pa.Array, ranks: Mapping[bytes, int]) -> pa.ListArray:
    """Apply BPE merges and return the token ids of each word.

    A word in the vocabulary maps directly to its token. Otherwise, adjacent pairs are merged lowest
    rank first, with ties broken left to right, until no pair forms a token.
    """
    words = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    encoded_chunks = [
        _MergeState(chunk, ranks).run()
        for chunk in chunk_by_size(words, len, _BYTES_PER_REPLAY)
    ]
    merged_ids = pa.chunked_array(encoded_chunks, pa.list_(pa.int32())).combine_chunks()
    exact_match_ids = [
        [ranks[word]] if word and word in ranks else None for word in words
    ]
    return pc.coalesce(pa.array(exact_match_ids, merged_ids.type), merged_ids)


class _MergeState:
    """Concatenated words stored as linked lists of tokens, indexed by starting byte offset.

    `pairs` maps each position to the rank of merging its token with the next one, and `places` is
    the inverted index from rank to positions. Stale entries that disagree with `pairs` are skipped.
    """

    def __init__(self, words: Sequence[bytes], ranks: Mapping[bytes, int]) -> None:
        self.data, self.ranks = b"".join(words), ranks
        self.bounds = np.cumsum([0, *map(len, words)])
        byte_values = np.frombuffer(self.data + b"\0", np.uint8).astype(np.uint16)
        previous = np.arange(-1, len(self.data))
        previous[self.bounds] = _NONE

        self.tokens = np.array([ranks[bytes([byte])] for byte in range(256)])[
            byte_values[:-1]
        ].tolist()
        self.ends = list(range(1, len(byte_values)))
        self.previous = previous.tolist()
        self.places: defaultdict[int, list[int]] = defaultdict(list)
        pair_ranks = np.full(len(self.data), _NONE)
        pair_starts = np.flatnonzero(previous[1:] != _NONE)
        pair_keys = byte_values[pair_starts] << 8 | byte_values[pair_starts + 1]
        order = np.argsort(pair_keys, kind="stable")
        for positions in np.split(
            pair_starts[order], np.flatnonzero(np.diff(pair_keys[order])) + 1
        ):
            if (
                len(positions)
                and (rank := ranks.get(self.data[positions[0] : positions[0] + 2]))
                is not None
            ):
                pair_ranks[positions], self.places[rank] = rank, positions.tolist()
        self.pairs = pair_ranks.tolist()

    def run(self) -> pa.ListArray:
        """Apply every merge in rank order and return the token ids of each word."""
        rank_heap = sorted(self.places)
        while rank_heap:
            self._merge(heappop(rank_heap), rank_heap)
        tokens = np.array(self.tokens, np.int32)
        token_starts = np.flatnonzero(tokens != _NONE)
        return to_list_array(
            tokens[token_starts], np.diff(np.searchsorted(token_starts, self.bounds))
        )

    def _merge(self, rank: int, rank_heap: list[int]) -> None:
        """Merge the pairs of one rank from left to right and index the resulting pairs."""
        data = self.data
        get_rank = self.ranks.get
        positions_by_rank = self.places
        tokens = self.tokens
        ends = self.ends
        previous = self.previous
        pair_ranks = self.pairs
        pair_starts = positions_by_rank[rank]
        pair_starts.sort(reverse=True)
        while pair_starts:
            left = pair_starts.pop()
            if pair_ranks[left] != rank:
                continue
            right = ends[left]
            end = ends[left] = ends[right]
            tokens[left] = rank
            tokens[right] = pair_ranks[right] = pair_ranks[left] = _NONE
            affected_pairs = [(previous[left], end)] if previous[left] != _NONE else []
            if previous[end] != _NONE:
                previous[end] = left
                affected_pairs.append((left, ends[end]))
            for pair_start, pair_end in affected_pairs:
                new_rank = pair_ranks[pair_start] = get_rank(
                    data[pair_start:pair_end], _NONE
                )
                if new_rank != _NONE:
                    if not positions_by_rank[new_rank]:
                        heappush(rank_heap, new_rank)
                    positions_by_rank[new_rank].append(pair_start)
            if pair_starts and rank_heap and rank_heap[0] < rank:
                # A new pair has a lower rank and must merge first, so requeue the current rank.
                return heappush(rank_heap, rank)


def split_words(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Pre-tokenize texts, returning the distinct words and each text as indices into them.

    `SPLIT_PATTERN` runs only on distinct segments, skipping those that are clearly a single word.
    """
    text_segments = _split_at_word_boundaries(texts.cast(pa.string()))
    segments = text_segments.flatten().dictionary_encode()
    distinct_segments = segments.dictionary
    find_words = regex.compile(SPLIT_PATTERN).findall
    indices_to_split = np.flatnonzero(
        pc.invert(pc.match_substring_regex(distinct_segments, r"^ ?\pL+$"))
    )
    segment_words = _replace_rows(
        to_list_array(distinct_segments, np.ones(len(distinct_segments))),
        indices_to_split,
        pa.array(
            map(find_words, distinct_segments.take(indices_to_split).to_pylist()),
            pa.list_(pa.string()),
        ),
    )
    words = segment_words.flatten().dictionary_encode()
    word_indices = to_list_array(words.indices, segment_words.value_lengths())
    return words.dictionary, _expand_indexes(
        to_list_array(segments.indices, text_segments.value_lengths()), word_indices
    )


def _split_at_word_boundaries(texts: pa.StringArray) -> pa.ListArray:
    """Split texts into zero-copy segments at guaranteed word boundaries.

    A word always starts at a space before non-whitespace, and in ASCII at a non-letter that
    follows a letter.
    """
    text_offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    text_offsets = text_offsets - text_offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    # Skip a space at the end of a text, since the following byte belongs to the next text.
    space_offsets = np.flatnonzero((data == ord(" ")) & ~is_boundary[1:])
    is_boundary[space_offsets] |= ~_MAY_BEGIN_SPACE[data[space_offsets + 1]]
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return to_list_array(segments, np.diff(np.searchsorted(boundaries, text_offsets)))


def _replace_rows(
    lists: pa.ListArray, row_indices: np.ndarray, replacements: pa.ListArray
) -> pa.ListArray:
    """Return `lists` with the rows at `row_indices` replaced by `replacements`."""
    take_indices = np.arange(len(lists))
    take_indices[row_indices] = len(lists) + np.arange(len(row_indices))
    return pa.concat_arrays([lists.cast(replacements.type), replacements]).take(
        take_indices
    )


def _expand_indexes(indices: pa.ListArray, lists: pa.ListArray) -> pa.ListArray:
    """Replace each index with the elements of the corresponding row of `lists`."""
    gathered = lists.take(indices.flatten())
    return pa.ListArray.from_arrays(
        gathered.offsets.take(indices.offsets), gathered.flatten()
    )


def _valid_text() -> Column:
    return F.make_valid_utf8(text_bytes().cast("string")).alias("text")


def _count_words(docs: DataFrame) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            words, word_indices = split_words(batch["text"])
            yield words, np.bincount(flatten_lists(word_indices))

    partial_counts = map_batches(
        docs.select(_valid_text()), count_per_batch, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _encode_frequent_words(docs: DataFrame, ranks_bc: Broadcast) -> pa.Table:
    """Encode all short words above a frequency cutoff that admits at most `SHARED_WORDS` words."""
    word_counts = _count_words(docs).filter(
        f"count > 1 AND octet_length(word) <= {SHARED_WORD_BYTES}"
    )
    with staged(word_counts.withColumn("tier", F.floor(4 * F.log2("count")))) as words:
        tier_sizes = sorted(words.groupBy("tier").count().collect(), reverse=True)
        cumulative_sizes = accumulate(size for _, size in tier_sizes)
        broadcast_tiers = [
            tier
            for (tier, _), total in zip(tier_sizes, cumulative_sizes)
            if total <= SHARED_WORDS
        ]
        token_ids = apply_arrow_udf(
            docs.sparkSession,
            lambda batch: apply_merges(batch, ranks_bc.value),
            "array<int>",
            "word",
        )
        return (
            words.filter(F.col("tier").isin(broadcast_tiers))
            .select("word", token_ids.alias("ids"))
            .toArrow()
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each full `text` into a `token_ids` column, matching tiktoken's `encode_ordinary`.

    Null and empty texts produce an empty array, and invalid UTF-8 is replaced with U+FFFD. All rows
    are preserved, including duplicates, and an existing `token_ids` column is overwritten.
    """
    sc = docs.sparkSession.sparkContext
    ranks_bc = sc.broadcast(vocabulary.ranks)
    lookup_table = _encode_frequent_words(docs, ranks_bc)
    lookup_bc = sc.broadcast(
        [column.combine_chunks() for column in lookup_table.columns]
    )

    def encode_batch(batch: pa.Array) -> pa.Array:
        frequent_words, frequent_ids = lookup_bc.value
        words, word_indices = split_words(batch)
        ids = frequent_ids.take(pc.index_in(words, frequent_words))
        rare_indices = np.flatnonzero(ids.is_null())
        return _expand_indexes(
            word_indices,
            _replace_rows(
                ids,
                rare_indices,
                apply_merges(words.take(rare_indices), ranks_bc.value),
            ),
        )

    token_ids = apply_arrow_udf(
        docs.sparkSession, encode_batch, "array<int>", _valid_text()
    )
    return docs.withColumn("token_ids", token_ids)


def decode(spark: SparkSession, token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes, returning null if the array is null or contains an unknown id."""
    ids = pa.array(vocabulary.ranks.values(), pa.int32())
    tokens = pa.array(vocabulary.ranks.keys(), pa.binary())
    vocab_bc = spark.sparkContext.broadcast((ids, tokens))

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        vocab_ids, vocab_tokens = vocab_bc.value
        token_bytes = vocab_tokens.take(pc.index_in(id_lists.flatten(), vocab_ids))
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        return pc.if_else(
            id_lists.is_valid(),
            pc.binary_join(to_list_array(token_bytes, lengths), b""),
            None,
        )

    return apply_arrow_udf(spark, decode_batch, "binary", token_ids.cast("array<int>"))


def pack_token_ids(spark: SparkSession, token_ids: Column) -> Column:
    """Serialize token ids as little-endian uint32, the format that training data loaders read."""

    def pack_batch(id_lists: pa.Array) -> list[bytes | None]:
        id_arrays = id_lists.to_numpy(zero_copy_only=False)
        return [
            None if ids is None else ids.astype("<u4").tobytes() for ids in id_arrays
        ]

    return apply_arrow_udf(spark, pack_batch, "binary", token_ids.cast("array<int>"))
