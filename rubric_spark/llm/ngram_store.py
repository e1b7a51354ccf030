"""Corpus n-gram counts, hash-partitioned into shards of bounded size.

Each shard is one row holding a log-frequency Bloom filter of its n-grams and the exact counts of its unigrams. The
number of shards grows with the corpus, so no pruning is needed at any scale. N-grams are keyed by 64-bit hashes and
packed into binary values for the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rubric_spark.llm import frequency_filter
from rubric_spark.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    ragged_indices,
    slices,
    utf8_bytes,
)
from rubric_spark.llm.words import (
    GOLDEN_RATIO_64,
    NON_SPACE_TABLE,
    TokenizedTexts,
    mix64,
)

SLICE_BYTES = 2 << 20
PAYLOAD_COLUMNS = ("filter", "tokens", "token_counts")
_SHARD_SCHEMA = "shard int, n_tokens long, n_types long, n_grams long, filter binary, tokens binary, token_counts binary"
# Sentinel token that marks both the start and the end of a text.
_BOUNDARY_HASH = GOLDEN_RATIO_64
_MERGE_AFTER = 1 << 21


@dataclass(frozen=True)
class NGrams:
    """The n-grams of a batch of texts, each padded with a boundary token at both ends.

    For each token, ``texts`` holds the index of its text and ``places`` its position in that text. ``codes`` has one
    row per n-gram length, giving the index into the sorted ``keys`` of the n-gram ending at each position, or -1.
    """

    keys: np.ndarray
    codes: np.ndarray
    texts: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> NGrams:
        """Extract n-grams up to length ``order``, splitting on ASCII whitespace and lowercasing ASCII letters."""
        words = TokenizedTexts.of(texts, NON_SPACE_TABLE)
        text_indices, positions = ragged_indices(words.counts + 2)
        tokens = np.full(len(text_indices), _BOUNDARY_HASH)
        tokens[(positions > 0) & (positions <= words.counts[text_indices])] = (
            words.hashes()
        )
        hashes = [tokens]
        for _ in range(1, order):
            hashes.append(mix64(np.roll(hashes[-1], 1) * GOLDEN_RATIO_64 + tokens))
        is_complete = positions >= np.arange(order)[:, None]
        codes = np.full(is_complete.shape, -1, np.int32)
        keys, codes[is_complete] = np.unique(
            np.stack(hashes)[is_complete], return_inverse=True
        )
        return cls(keys, codes, text_indices, positions)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's count and whether it is a unigram. The start boundary is used only as context."""
        counted_codes = self.codes[:, self.places > 0]
        is_token = np.zeros(len(self.keys), bool)
        is_token[counted_codes[0]] = True
        return (
            np.bincount(counted_codes[counted_codes >= 0], minlength=len(self.keys)),
            is_token,
        )


def shard_ranges(keys: np.ndarray, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard IDs that the sorted keys map to, and the offsets of each shard's range of keys."""
    shard_ids, sizes = np.unique(
        (keys >> 32) * np.uint64(num_shards) >> 32, return_counts=True
    )
    return shard_ids.astype(np.int32), sizes_to_offsets(sizes)


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between each pair of consecutive offsets into one binary value."""
    return to_binary_array(values.view(np.uint8), values.itemsize * offsets).cast(
        pa.binary()
    )


def unpack_binary(array: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack binary values into a single flat array of ``dtype``."""
    return utf8_bytes(
        array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    )[0].view(dtype)


def build_shards(
    texts: DataFrame,
    num_shards: int,
    order: int,
    level_thresholds: np.ndarray,
    bits_per_entry: int,
) -> DataFrame:
    """Count all n-grams in ``text`` and return one row per non-empty shard, with its token, type and n-gram totals.

    Each slice of text is pre-aggregated before the shuffle, so even the most frequent word produces only one entry
    per slice. Each shard merges its partial counts incrementally.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"], SLICE_BYTES):
                ngrams = NGrams.of(batch["text"][row_slice], order)
                (counts, is_token), (shard_ids, offsets) = (
                    ngrams.counts(),
                    shard_ranges(ngrams.keys, num_shards),
                )
                columns = {
                    "keys": ngrams.keys,
                    "counts": counts.astype(np.uint32),
                    "is_token": is_token,
                }
                yield pa.record_batch(
                    {"shard": shard_ids}
                    | {
                        name: packed(values, offsets)
                        for name, values in columns.items()
                    }
                )

    def build_shard(
        shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts, is_token = _aggregate_shard_counts(batches)
        payload = (
            frequency_filter.build(keys, counts, level_thresholds, bits_per_entry),
            keys[is_token],
            counts[is_token],
        )
        totals = {
            "n_tokens": counts[is_token].sum(),
            "n_types": is_token.sum(),
            "n_grams": len(keys),
        }
        row = {"shard": shard[0], **totals} | {
            name: values.tobytes() for name, values in zip(PAYLOAD_COLUMNS, payload)
        }
        yield pa.RecordBatch.from_pylist([row])

    partial_counts = texts.mapInArrow(
        count_ngrams, "shard int, keys binary, counts binary, is_token binary"
    )
    return (
        partial_counts.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(build_shard, _SHARD_SCHEMA)
    )


def look_up(
    shard: Mapping[str, bytes] | None, keys: np.ndarray, max_level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's level in the shard's filter and, for unigrams, its exact count. Unknown keys get 0."""
    counts = np.zeros(len(keys), np.int64)
    if shard is None:
        return np.zeros(len(keys), np.uint8), counts
    tokens = np.frombuffer(shard["tokens"], np.uint64)
    if len(tokens):
        indices = np.minimum(tokens.searchsorted(keys), len(tokens) - 1)
        counts = np.frombuffer(shard["token_counts"], np.int64)[indices] * (
            tokens[indices] == keys
        )
    return (
        frequency_filter.probe(
            np.frombuffer(shard["filter"], np.uint64), keys, max_level
        ),
        counts,
    )


def look_up_requests(
    shards_df: DataFrame, num_shards: int, requests: DataFrame, max_level: int
) -> DataFrame:
    """Run :func:`look_up` on rows of ``shard``, ``asker`` and packed ``keys``, returning ``levels`` and ``counts``.

    Each shard row sorts before its requests, so a task holds only one shard and one batch in memory regardless of
    the number of requests.
    """

    def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_cache = {}
        for batch in batches:
            for shard_id in pc.unique(batch["shard"]).to_pylist():
                rows = batch.filter(pc.equal(batch["shard"], shard_id))
                if not rows["asker"][0].is_valid:
                    shard_cache = {shard_id: rows[:1].to_pylist()[0]}
                    rows = rows[1:]
                keys, offsets = utf8_bytes(rows["keys"])
                levels, counts = look_up(
                    shard_cache.get(shard_id), keys.view(np.uint64), max_level
                )
                results = {
                    "levels": packed(levels, offsets // 8),
                    "counts": packed(counts, offsets // 8),
                }
                yield pa.record_batch(
                    {"shard": rows["shard"], "asker": rows["asker"], **results}
                )

    combined_df = shards_df.select("shard", *PAYLOAD_COLUMNS).unionByName(
        requests, allowMissingColumns=True
    )
    sorted_df = combined_df.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", "asker"
    )
    return sorted_df.mapInArrow(
        probe_shards, "shard int, asker int, levels binary, counts binary"
    )


def _aggregate_shard_counts(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge a shard's partial counts into sorted distinct keys, their total counts and a unigram mask."""
    pending = []
    for batch in batches:
        dtypes = {"keys": np.uint64, "counts": np.uint32, "is_token": bool}
        pending.append(
            [unpack_binary(batch[name], dtype) for name, dtype in dtypes.items()]
        )
        if sum(len(keys) for keys, _, _ in pending[1:]) > _MERGE_AFTER:
            pending = [_merge_counts(pending)]
    return _merge_counts(pending)


def _merge_counts(partial_counts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, counts, is_token = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys)
    keys = keys[order]
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return (
        keys[run_starts],
        np.add.reduceat(counts[order], run_starts, dtype=np.int64),
        is_token[order[run_starts]],
    )
