"""Sort each document's shingles in a global order, rarest first, and split them into fragments at fixed boundaries.

Texts are hash-partitioned into blocks of roughly equal size. Each block sends its distinct shingles and their counts
to buckets, which aggregate the counts and return each shingle's frequency class. Shingles are packed into byte strings
for the shuffle, and a shingle that occurs in every document costs only one entry per block.
"""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rubric_spark import runtime
from rubric_spark.llm.batches import (
    to_binary_array,
    to_list_array,
    group_into_lists,
    sizes_to_offsets,
    ragged_indices,
    slices,
    utf8_bytes,
)
from rubric_spark.llm.words import NON_SPACE_TABLE, TokenizedTexts, hash_windows

# A shingle's sort key is a positive 64-bit integer: its frequency class in the high bits, then this many hash bits.
_HASH_BITS = 57
# Per-row overhead, added to the text length when sizing blocks.
_ROW_BYTES = 64
_SHINGLE_SET_SCHEMA = "n_shingles long, n_shared long, fingerprint binary, prefix array<long>, segments array<array<long>>"


def build_ordered_shingle_sets(
    texts: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    n_fragments: int,
    block_bytes: int,
) -> DataFrame:
    """Convert ``(row_key, text)`` rows to sets of ``shingle_size``-word shingles for a similarity join at ``threshold``.

    Each row gets ``n_shingles`` and ``n_shared``, the number of its shingles that may also occur in other rows.
    Rows with enough shared shingles to reach the threshold also get a ``fingerprint`` of the full set, ``segments``
    (the shared shingles, one list per fragment) and a ``prefix``, which any similar set must intersect.
    """
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    n_blocks = max(
        runtime.estimate_task_slots(spark), math.ceil(total_bytes / block_bytes)
    )
    block_id = F.pmod(F.xxhash64("row_key"), F.lit(n_blocks))
    blocks = texts.withColumn("block", block_id).repartition("block")

    def count_shingles(rows: pa.Table) -> pa.Table:
        return _count_shingles_by_bucket(rows, shingle_size, n_blocks)

    def order_shingles(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_block_shingle_sets(
            rows, responses, shingle_size, threshold, n_fragments
        )

    responses = (
        blocks.groupBy("block")
        .applyInArrow(
            count_shingles, "bucket long, asker long, shingles binary, counts binary"
        )
        .groupBy("bucket")
        .applyInArrow(
            _compute_frequency_classes, "bucket long, asker long, classes binary"
        )
    )
    schema = StructType(
        [texts.schema["row_key"], *StructType.fromDDL(_SHINGLE_SET_SCHEMA)]
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(order_shingles, schema)
    )


def compute_fragment_boundaries(n_fragments: int) -> np.ndarray:
    """Return sort keys that split the order evenly, assuming occurrences halve with each frequency class."""
    freq_classes = 1 - np.log2(1 - np.arange(1, n_fragments) / n_fragments)
    return (freq_classes * 2.0**_HASH_BITS).astype(np.int64)


def _build_postings(
    rows: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingle hashes, and the row and shingle indices of its sorted postings."""
    texts = rows["text"].combine_chunks()
    hashes, row_indices = [], []
    for batch in slices(texts):
        words = TokenizedTexts.of(texts[batch], NON_SPACE_TABLE)
        word_hashes = words.hashes()
        for length, starts in words.shingles(shingle_size).items():
            hashes.append(hash_windows(word_hashes, starts, length))
            row_indices.append(batch.start + words.text_numbers(starts))
    distinct_hashes, codes = np.unique(np.concatenate(hashes), return_inverse=True)
    postings = np.sort(np.concatenate(row_indices) << 32 | codes)
    postings = postings[np.diff(postings, prepend=-1) > 0]
    return distinct_hashes, postings >> 32, postings & 0xFFFFFFFF


def _count_shingles_by_bucket(
    rows: pa.Table, shingle_size: int, n_buckets: int
) -> pa.Table:
    """Count a block's rows per shingle, bucketing by the upper 32 hash bits and emitting only the lower 32.

    Collisions inflate a shingle's frequency, but equally for every block, so the global order stays consistent.
    """
    distinct_hashes, _, codes = _build_postings(rows, shingle_size)
    counts = np.bincount(codes, minlength=len(distinct_hashes)).astype(np.uint32)
    bucket_ids, bucket_sizes = np.unique(
        (distinct_hashes >> 32) * np.uint64(n_buckets) >> 32, return_counts=True
    )
    offsets = 4 * sizes_to_offsets(bucket_sizes)
    return pa.table(
        {
            "bucket": bucket_ids.astype(np.int64),
            "asker": pa.repeat(rows["block"][0], len(bucket_ids)),
            "shingles": to_binary_array(
                distinct_hashes.astype(np.uint32), offsets
            ).cast(pa.binary()),
            "counts": to_binary_array(counts, offsets).cast(pa.binary()),
        }
    )


def _compute_frequency_classes(requests: pa.Table) -> pa.Table:
    """Return one byte per shingle for each block: ``ceil(log2(document frequency))``, or 0 if only one row has it."""
    shingles, offsets = utf8_bytes(requests["shingles"].combine_chunks())
    counts, _ = utf8_bytes(requests["counts"].combine_chunks())
    _, codes = np.unique(shingles.view(np.uint32), return_inverse=True)
    freq_classes = np.ceil(np.log2(np.bincount(codes, counts.view(np.uint32)))).astype(
        np.uint8
    )
    packed_classes = to_binary_array(freq_classes[codes], offsets // 4).cast(
        pa.binary()
    )
    return requests.select(["bucket", "asker"]).append_column("classes", packed_classes)


def _build_block_shingle_sets(
    rows: pa.Table,
    responses: pa.Table,
    shingle_size: int,
    threshold: Fraction,
    n_fragments: int,
) -> pa.Table:
    distinct_hashes, row_indices, codes = _build_postings(rows, shingle_size)
    freq_classes, _ = utf8_bytes(
        responses.sort_by("bucket")["classes"].combine_chunks()
    )
    sort_keys = freq_classes.astype(np.int64) << _HASH_BITS | (
        distinct_hashes >> 64 - _HASH_BITS
    ).astype(np.int64)
    is_shared = freq_classes[codes] > 0
    n_shingles = np.bincount(row_indices, minlength=len(rows))
    n_shared = np.bincount(row_indices[is_shared], minlength=len(rows))
    min_overlap = np.maximum(
        -(-n_shingles * threshold.numerator // threshold.denominator), 1
    )
    is_candidate = n_shared >= min_overlap

    offsets = sizes_to_offsets(n_shingles)
    fingerprints = [None] * len(rows)
    shared_keys = [sort_keys[:0]]
    for row in np.flatnonzero(is_candidate):
        row_codes = codes[offsets[row] : offsets[row + 1]]
        fingerprints[row] = hashlib.blake2b(
            distinct_hashes[row_codes], digest_size=16
        ).digest()
        shared_keys.append(np.sort(sort_keys[row_codes])[-n_shared[row] :])
    shared_keys = np.concatenate(shared_keys)
    key_rows, positions = ragged_indices(n_shared * is_candidate)
    in_prefix = positions <= (n_shared - min_overlap)[key_rows]
    segment_ids = key_rows * n_fragments + np.searchsorted(
        compute_fragment_boundaries(n_fragments), shared_keys
    )
    segments = group_into_lists(segment_ids, shared_keys, len(rows) * n_fragments)
    return pa.table(
        {
            "row_key": rows["row_key"],
            "n_shingles": n_shingles,
            "n_shared": n_shared,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "prefix": group_into_lists(
                key_rows[in_prefix], shared_keys[in_prefix], len(rows)
            ),
            "segments": to_list_array(n_fragments * np.arange(len(rows) + 1), segments),
        }
    )
