"""64-bit hashes of words and sliding word windows, deterministic across machines."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


class Windows(NamedTuple):
    """Sliding word windows as parallel arrays of text index, starting word offset and hash."""

    text: np.ndarray
    start: np.ndarray
    hash: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def hash_words(text: bytes) -> np.ndarray:
    """Hash each word, splitting on ASCII whitespace (U+0009-U+000D and U+0020)."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of `length` word hashes, in O(log length) passes.

    Each pass combines two adjacent or overlapping windows into the hash of the one spanning both.
    """
    if len(words) < length:
        return words[:0]
    hashes, width = words + np.uint64(seed), 1
    while width < length:
        step = min(width, length - width)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        width += step
    return hashes


def hash_windows(texts: Sequence[np.ndarray], length: int, seed: int = 0) -> Windows:
    """Return all `length`-word windows, in order, for one or more texts given as word hashes."""
    word_counts = np.array([len(words) for words in texts])
    window_counts = np.maximum(word_counts - length + 1, 0)
    text_idx = np.repeat(np.arange(len(texts), dtype=np.int32), window_counts)
    starts = (
        np.arange(len(text_idx)) - (np.cumsum(window_counts) - window_counts)[text_idx]
    )
    hashes = window_hashes(np.concatenate(texts), length, seed)
    return Windows(
        text_idx,
        starts.astype(np.int32),
        hashes[starts + (np.cumsum(word_counts) - word_counts)[text_idx]],
    )
