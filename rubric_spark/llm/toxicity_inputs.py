"""Feature extraction for the toxicity network: overlapping word windows with word and character n-gram features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rubric_spark.llm.batches import (
    group_into_lists,
    sizes_to_offsets,
    lookup_indices,
    ragged_indices,
    slices,
)
from rubric_spark.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, hash_prefixes

CHANNELS = ("word", "character")
# Character n-gram lengths in bytes. Each word is padded with a space on both sides.
_CHAR_NGRAM_SIZES = np.array([4, 5, 6])
# Number of most frequent words that get dedicated embeddings, whether or not they discriminate between the classes.
_CONTEXT_WORDS = 200
# Minimum number of top n-grams to select, even when there are too few labels for any to be significant.
_MIN_NGRAM_COUNT = 10
# Number of hash buckets per channel for features without a dedicated embedding.
NUM_SHARED_EMBEDDINGS = 1 << 12


@dataclass(frozen=True)
class Windows:
    """Sliding word windows over a batch of texts.

    ``words`` has one row of word ids per window, and ``texts`` holds the index of each window's source text.
    ``features`` lists the embedding table rows for each channel and word id. In each table, the dedicated embeddings
    precede the shared ones. Only the padding token used for short texts has no features.
    """

    words: np.ndarray
    texts: np.ndarray
    features: dict[str, pa.ListArray]

    @classmethod
    def of(
        cls, texts: pa.Array, vocab: dict[str, np.ndarray], size: int, stride: int
    ) -> Windows:
        """Split each text into windows that start ``stride`` words apart, aligning the last with the final word."""
        words, word_ids, num_distinct, features = _extract_word_features(texts)
        text_indices, window_indices = ragged_indices(
            np.where(
                words.counts > 0, 1 - np.maximum(words.counts - size, 0) // -stride, 0
            )
        )
        starts = words.bounds[text_indices]
        ends = words.bounds[text_indices + 1]
        window_starts = np.maximum(
            np.minimum(starts + stride * window_indices, ends - size), starts
        )
        positions = window_starts[:, None] + np.arange(size)
        padded_ids = np.where(
            positions < ends[:, None],
            word_ids.take(positions, mode="clip"),
            num_distinct,
        )
        embedding_rows = {}
        for channel, (feature_word_ids, hashes) in features.items():
            rows = lookup_indices(vocab[channel], hashes)
            shared_rows = len(vocab[channel]) + (hashes % NUM_SHARED_EMBEDDINGS).astype(
                np.int32
            )
            embedding_rows[channel] = group_into_lists(
                feature_word_ids,
                np.where(rows >= 0, rows, shared_rows),
                num_distinct + 1,
            )
        return cls(padded_ids, text_indices, embedding_rows)

    @classmethod
    def drawn(
        cls, chunks: Sequence[Windows], text_offsets: Sequence[int], indices: np.ndarray
    ) -> Windows:
        """Gather windows by global index from consecutive chunks of texts, keeping only the words they use."""
        bounds = sizes_to_offsets([len(chunk.texts) for chunk in chunks])
        words = []
        texts = []
        features = []
        for chunk, text_offset, start, stop in zip(
            chunks, text_offsets, bounds, bounds[1:]
        ):
            local_indices = indices[(indices >= start) & (indices < stop)] - start
            used_ids, remapped_ids = np.unique(
                chunk.words[local_indices], return_inverse=True
            )
            words.append(
                remapped_ids
                + sum(len(chunk_features[0]) for chunk_features in features)
            )
            texts.append(chunk.texts[local_indices] + text_offset)
            features.append(
                [chunk.features[channel].take(used_ids) for channel in CHANNELS]
            )
        by_channel = dict(zip(CHANNELS, map(pa.concat_arrays, zip(*features))))
        return cls(np.concatenate(words), np.concatenate(texts), by_channel)


def select_informative_features(
    texts: pa.Array, toxic: np.ndarray, max_features: int
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return, per channel, the hashes and log-count ratios of the features that get a dedicated embedding.

    A feature is selected if its likelihood-ratio statistic exceeds a threshold corrected for multiple comparisons, so
    the network cannot use rare words to memorize training examples. At most ``max_features`` are selected this way,
    highest statistic first, and the ratios of marginally significant features are shrunk.
    """
    totals = dict.fromkeys(CHANNELS, (np.zeros(0, np.uint64), [], []))
    for chunk in slices(texts):
        words, word_ids, num_distinct, features = _extract_word_features(texts[chunk])
        text_word_pairs = pc.unique(
            ragged_indices(words.counts)[0] << 32 | word_ids
        ).to_numpy()
        doc_freq = np.bincount(
            text_word_pairs & 0xFFFFFFFF, minlength=num_distinct
        ).astype(float)
        toxic_doc_freq = np.bincount(
            text_word_pairs & 0xFFFFFFFF,
            toxic[chunk][text_word_pairs >> 32],
            num_distinct,
        ).astype(float)
        for channel, (feature_word_ids, hashes) in features.items():
            chunk_totals = _sum_counts_by_hash(
                hashes, doc_freq[feature_word_ids], toxic_doc_freq[feature_word_ids]
            )
            totals[channel] = _sum_counts_by_hash(
                *map(np.concatenate, zip(totals[channel], chunk_totals))
            )
    return {
        "word": _select_top_features(
            *totals["word"], max_features, context=_CONTEXT_WORDS
        ),
        "character": _select_top_features(
            *totals["character"], max_features, fewest=_MIN_NGRAM_COUNT
        ),
    }


def _sum_counts_by_hash(
    hashes: np.ndarray, *counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct hashes in ascending order, followed by the per-hash sums of each array in ``counts``."""
    distinct, inverse = np.unique(hashes, return_inverse=True)
    return distinct, *(np.bincount(inverse, values, len(distinct)) for values in counts)


def _select_top_features(
    hashes: np.ndarray,
    total: np.ndarray,
    toxic: np.ndarray,
    max_features: int,
    fewest: int = 0,
    context: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    clean = total - toxic
    toxic_rate = (toxic.sum() + 1) / (total.sum() + 2)
    class_counts = ((toxic, total * toxic_rate), (clean, total * (1 - toxic_rate)))
    statistic = sum(
        observed * np.log(np.maximum(observed, 1) / expected)
        for observed, expected in class_counts
    )
    threshold = np.log1p(len(hashes))
    top_indices = np.argsort(-statistic, kind="stable")[
        : min(max(np.count_nonzero(statistic > threshold), fewest), max_features)
    ]
    selected = np.union1d(top_indices, np.argsort(-total, kind="stable")[:context])
    ratios = (
        np.log((toxic / toxic_rate + 1) / (clean / (1 - toxic_rate) + 1))
        * statistic
        / (statistic + threshold)
    )
    return hashes[selected], ratios[selected]


def _extract_word_features(
    texts: pa.Array,
) -> tuple[TokenizedTexts, np.ndarray, int, dict[str, tuple[np.ndarray, np.ndarray]]]:
    """Return the tokenized texts, word ids, distinct word count, and (word ids, feature hashes) for each channel."""
    words = TokenizedTexts.of(pc.utf8_lower(texts), ALPHANUMERIC_TABLE)
    encoded = pa.array(words.hashes()).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    num_distinct = len(encoded.dictionary)
    occurrences = np.empty(num_distinct, np.int64)
    occurrences[word_ids] = np.arange(len(word_ids))

    lengths = words.ends[occurrences] - words.starts[occurrences] + 2
    byte_word_ids, byte_offsets = ragged_indices(lengths)
    remaining_bytes = lengths[byte_word_ids] - byte_offsets
    padded_bytes = words.data.take(
        words.starts[occurrences][byte_word_ids] + byte_offsets - 1, mode="clip"
    )
    padded_bytes[(byte_offsets == 0) | (remaining_bytes == 1)] = ord(" ")
    starts, size_indices = np.nonzero(remaining_bytes[:, None] >= _CHAR_NGRAM_SIZES)
    features = {
        "word": (np.arange(num_distinct), encoded.dictionary.to_numpy()),
        "character": (
            byte_word_ids[starts],
            hash_prefixes(padded_bytes, starts, _CHAR_NGRAM_SIZES[size_indices]),
        ),
    }
    return words, word_ids, num_distinct, features
