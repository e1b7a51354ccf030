"""Vectorized tokenization and word hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rubric_spark.llm.batches import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    ragged_indices,
    utf8_bytes,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def build_byte_table(byte_class: bytes) -> bytes:
    """Build a translation table that maps bytes in a regex character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(byte_class, bytes([value]))) for value in range(256))


# Lookup tables for word bytes. Both treat non-ASCII characters as word characters.
NON_SPACE_TABLE = build_byte_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC_TABLE = build_byte_table(rb"[0-9a-z\x80-\xFF]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte string by its length and first eight bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    unused_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    return mix64(
        (uint64_view[starts] << unused_bits)
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )


def hash_windows(
    word_hashes: np.ndarray, start_indices: np.ndarray, size: int
) -> np.ndarray:
    """Return a 64-bit hash of the ``size``-word window at each start index."""
    combined = np.full(len(start_indices), size, np.uint64)
    for offset in range(size):
        combined *= GOLDEN_RATIO_64
        combined += word_hashes[offset:].take(start_indices)
    return mix64(combined)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts, ASCII-lowercased and tokenized into words.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` begins at byte ``text_starts[t]`` and contains the words from
    ``bounds[t]`` up to but excluding ``bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_table: bytes) -> TokenizedTexts:
        """Tokenize texts into maximal runs of the bytes that ``byte_table`` maps to 1."""
        data, offsets = utf8_bytes(pc.ascii_lower(texts))
        is_word_byte = np.frombuffer(data.tobytes().translate(byte_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, ends, offsets, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        word_indices, block_indices = ragged_indices((self.ends - self.starts + 7) >> 3)
        block_starts = self.starts[word_indices] + 8 * block_indices
        block_hashes = hash_prefixes(
            self.data, block_starts, self.ends[word_indices] - block_starts
        )
        return np.add.reduceat(block_hashes, np.flatnonzero(block_indices == 0))

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every ``size``-word window that lies within a single text."""
        text_indices, positions = ragged_indices(np.maximum(self.counts - size + 1, 0))
        return self.bounds[text_indices] + positions

    def shingles(self, size: int) -> dict[int, np.ndarray]:
        """Return shingle start indices, keyed by length. A text with fewer than ``size`` words is a single shingle."""
        short_shingles = {
            length: self.bounds[:-1][self.counts == length] for length in range(1, size)
        }
        return {size: self.windows(size), **short_shingles}

    def text_numbers(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def phrases(self, start_indices: np.ndarray, size: int) -> pa.Array:
        """Return the ``size``-word phrase at each start index, as bytes joined by single spaces."""
        word_indices = (start_indices[:, None] + np.arange(size)).ravel()
        lengths = self.ends[word_indices] - self.starts[word_indices]
        parent_indices, byte_offsets = ragged_indices(lengths)
        word_bytes = to_binary_array(
            self.data[self.starts[word_indices][parent_indices] + byte_offsets],
            sizes_to_offsets(lengths),
        )
        return pc.binary_join(
            to_list_array(size * np.arange(len(start_indices) + 1), word_bytes),
            pa.scalar(b" ", pa.large_binary()),
        )

    def spans(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word range within its text, in code points."""
        continuation_offsets = np.flatnonzero((self.data & 0xC0) == 0x80)
        byte_offsets = np.stack(
            [
                self.text_starts[self.text_numbers(first_indices)],
                self.starts[first_indices],
                self.ends[last_indices],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return start - text_start, end - text_start
