"""64-bit word and shingle hashes that are deterministic across machines."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom uint64 values with SplitMix64. Distinct inputs never collide."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * multiplier
    return mixed ^ (mixed >> np.uint64(31))


def hash_words(text: bytes) -> np.ndarray:
    """Hash each word of UTF-8 text, after lowercasing ASCII letters and splitting on ASCII whitespace."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all ``width``-word shingles. Shorter input forms a single shingle."""
    width = min(width, len(word_hashes))
    num_shingles = len(word_hashes) - width + 1
    shingle_hashes = word_hashes[:num_shingles].copy()
    for offset in range(1, width):
        shingle_hashes *= _GOLDEN_GAMMA
        shingle_hashes += word_hashes[offset : offset + num_shingles]
    shingle_hashes.sort()
    return shingle_hashes[find_run_starts(shingle_hashes)]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start.nonzero()[0]
