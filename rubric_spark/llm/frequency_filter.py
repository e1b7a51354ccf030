"""A log-frequency Bloom filter that returns approximate counts without storing keys.

Each count is quantized to a level on a logarithmic scale, and its key is inserted once per level up to that one. A
lookup probes successive levels until one is absent. Levels are therefore never underestimated, and each level of
overestimation requires another false positive (Talbot and Osborne, "Randomised language modelling for statistical
machine translation", 2007). All bits of an insertion fall in one 64-bit word, so a probe is a single memory access.
"""

from __future__ import annotations

import math

import numpy as np

from rubric_spark.llm.words import GOLDEN_RATIO_64, mix64

_BITS_PER_INSERTION = 5


def level_lower_bounds(base: float) -> np.ndarray:
    """Return the minimum count of each level, starting at level 1: powers of ``base``, rounded up and deduplicated."""
    return np.unique(
        np.ceil(base ** np.arange(math.floor(62 / math.log2(base)))).astype(np.int64)
    )


def level_representative_counts(lower_bounds: np.ndarray) -> np.ndarray:
    """Return the representative count of each level, starting at level 0: the geometric mean of its bounds."""
    return np.concatenate(
        [[0], np.sqrt(lower_bounds[:-1] * (lower_bounds[1:] - 1.0)), lower_bounds[-1:]]
    )


def build(
    keys: np.ndarray, counts: np.ndarray, lower_bounds: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a filter from distinct 64-bit keys, allocating ``bits_per_entry`` bits for each level of each key."""
    levels = np.searchsorted(lower_bounds, counts, "right")
    bits = np.zeros(1 + int(levels.sum()) * bits_per_entry // 64, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(bits, *bit_addresses(keys, level, len(bits)))
    return bits


def probe(bits: np.ndarray, keys: np.ndarray, max_level: int) -> np.ndarray:
    """Return the level of each key, or 0 if the key is not in the filter."""
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    for level in range(1, max_level + 1):
        word_indices, masks = bit_addresses(keys[active_indices], level, len(bits))
        active_indices = active_indices[bits[word_indices] & masks == masks]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels


def bit_addresses(
    keys: np.ndarray, level: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit word index and bit mask of each key at the given level."""
    hashes = mix64(keys + np.uint64(level * int(GOLDEN_RATIO_64) % 2**64))
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(_BITS_PER_INSERTION):
        masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return ((hashes >> 32) * np.uint64(num_words) >> 32).view(np.int64), masks
