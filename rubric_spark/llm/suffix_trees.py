"""Word-level suffix trees, truncated at a fixed depth and stored as sorted leaves.

Sorting the leaves removes the need for pointers: each node is a run of adjacent leaves that share a prefix up to the
node's depth, and its count is the sum of their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rubric_spark.llm.batches import to_binary_array, to_list_array, utf8_bytes
from rubric_spark.llm.words import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    build_byte_table,
    mix64,
)

# Punctuation and line breaks delimit segments, and phrases never cross them. Spaces and tabs only delimit words.
_SEGMENT_DELIMITER_TABLE = build_byte_table(rb"[.,;:!?\x0A-\x0D]")
_WORD_BYTE_TABLE = build_byte_table(rb"[^.,;:!?\x09-\x0D\x20]")
_NOTHING, _SPACE = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))


@dataclass(frozen=True)
class Suffixes:
    """The suffixes of the segments in a batch of texts, one starting at each word.

    ``paths`` has one row per depth, holding the ``vocabulary`` index of each suffix's word at that depth. Short
    suffixes are padded with the empty word. ``texts`` holds the index of each suffix's source text.
    """

    vocabulary: pa.Array
    paths: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, depth: int) -> Suffixes:
        """Tokenize the texts, lowercasing ASCII letters, and truncate their suffixes to ``depth`` words."""
        words = TokenizedTexts.of(texts, _WORD_BYTE_TABLE)
        n_words = len(words.starts)
        words_and_gaps = to_binary_array(
            words.data,
            np.append(np.column_stack([words.starts, words.ends]), len(words.data)),
        )
        encoded = words_and_gaps.take(2 * np.arange(n_words)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        pad_code = len(encoded.dictionary)

        continues_segment = np.ones(n_words + depth, bool)
        continues_segment[words.bounds] = False
        delimiter_offsets = np.flatnonzero(
            np.frombuffer(
                words.data.tobytes().translate(_SEGMENT_DELIMITER_TABLE), bool
            )
        )
        continues_segment[np.searchsorted(words.starts, delimiter_offsets)] = False
        paths = np.empty((depth, n_words), np.int32)
        in_segment = np.ones(n_words, bool)
        for level in range(depth):
            paths[level] = np.where(in_segment, np.roll(codes, -level), pad_code)
            in_segment &= continues_segment[level + 1 : level + 1 + n_words]
        vocabulary = pa.concat_arrays([encoded.dictionary, pa.array([_NOTHING])])
        return cls(
            vocabulary,
            paths,
            np.repeat(np.arange(len(texts), dtype=np.int32), words.counts),
        )

    def prefix_hashes(self, text_seeds: np.ndarray) -> Iterator[np.ndarray]:
        """For each prefix length from one word up, yield the hash of every suffix's prefix, seeded per source text."""
        word_hashes = np.append(
            TokenizedTexts.of(
                self.vocabulary.view(pa.large_string()), _WORD_BYTE_TABLE
            ).hashes(),
            GOLDEN_RATIO_64,
        )
        hashes = text_seeds[self.texts]
        for codes in self.paths:
            hashes = mix64(hashes + word_hashes[codes])
            yield hashes

    def sizes(self) -> np.ndarray:
        """Return the total byte length of the words in each suffix."""
        lengths = pc.binary_length(self.vocabulary).to_numpy()
        return sum(lengths[codes] for codes in self.paths)


@dataclass(frozen=True)
class SuffixForest:
    """One suffix tree per value of ``roots``, stored as sorted distinct leaves with their ``counts``.

    ``vocabulary`` and ``paths`` are as in :class:`Suffixes`. ``shared`` is the length of each leaf's longest common
    prefix (LCP) with the previous leaf, or -1 for the first leaf of a tree.
    """

    vocabulary: pa.Array
    roots: np.ndarray
    paths: np.ndarray
    counts: np.ndarray
    shared: np.ndarray

    @classmethod
    def of(
        cls,
        vocabulary: pa.Array,
        roots: np.ndarray,
        paths: np.ndarray,
        counts: np.ndarray,
    ) -> SuffixForest:
        """Sort the suffixes and merge duplicates into one leaf, summing their counts."""
        sort_keys = roots.astype(np.int64)
        for codes in paths:
            if sort_keys.max(initial=0) >= 2**62 // len(vocabulary):
                _, sort_keys = np.unique(sort_keys, return_inverse=True)
            sort_keys = sort_keys * len(vocabulary) + codes
        order = np.argsort(sort_keys)
        run_starts = np.flatnonzero(np.diff(sort_keys[order], prepend=-1))
        roots = roots[order[run_starts]]
        paths = paths.take(order[run_starts], axis=1)
        matches_previous = np.diff(roots, prepend=-1) == 0
        lcp = matches_previous.astype(np.int16) - 1
        for codes in paths:
            matches_previous &= np.diff(codes, prepend=-1) == 0
            lcp += matches_previous
        return cls(
            vocabulary,
            roots,
            paths,
            np.add.reduceat(counts[order], run_starts, dtype=np.int64),
            lcp,
        )

    def packed(self) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Serialize each tree as its root and two byte strings: the space-terminated leaf words and the leaf counts."""
        tree_offsets = np.append(np.flatnonzero(self.shared < 0), len(self.roots))
        terminated_words = pc.binary_join_element_wise(
            self.vocabulary, _NOTHING, _SPACE
        )
        data, offsets = utf8_bytes(terminated_words.take(self.paths.T.ravel()))
        words = to_binary_array(data, offsets[tree_offsets * len(self.paths)])
        counts = to_binary_array(self.counts.astype(np.uint32), 4 * tree_offsets)
        return (
            self.roots[tree_offsets[:-1]],
            words.cast(pa.binary()),
            counts.cast(pa.binary()),
        )

    @classmethod
    def merged(
        cls, roots: np.ndarray, words: pa.Array, counts: pa.Array
    ) -> SuffixForest:
        """Deserialize trees produced by :meth:`packed`, merging those with the same root."""
        (data, _), (count_bytes, offsets) = utf8_bytes(words), utf8_bytes(counts)
        encoded = to_binary_array(
            data, np.append(0, np.flatnonzero(data == ord(" ")) + 1)
        ).dictionary_encode()
        paths = encoded.indices.to_numpy().reshape(offsets[-1] // 4, -1).T
        vocabulary = pc.binary_slice(encoded.dictionary, 0, -1)
        return cls.of(
            vocabulary,
            roots.repeat(np.diff(offsets) // 4),
            paths,
            count_bytes.view(np.uint32),
        )

    def nodes(
        self, depth: int, min_count: int
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return the root, phrase and total count of each node at ``depth`` with a count of at least ``min_count``."""
        run_starts = np.flatnonzero(self.shared < depth)
        totals = np.add.reduceat(self.counts, run_starts)
        is_word = pc.binary_length(self.vocabulary).to_numpy() > 0
        keep_mask = (totals >= min_count) & (
            is_word[self.paths[depth - 1, run_starts]] if depth else True
        )
        run_starts = run_starts[keep_mask]
        words = self.vocabulary.take(self.paths[:depth, run_starts].T.ravel())
        phrases = pc.binary_join(
            to_list_array(depth * np.arange(len(run_starts) + 1), words), _SPACE
        )
        return self.roots[run_starts], phrases.cast(pa.string()), totals[keep_mask]
