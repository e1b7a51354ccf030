"""Compute pairwise overlaps of shingle sets in bulk, one fragment at a time.

Sets are partitioned into blocks of bounded size, with each family colocated, and a pair of blocks forms a tile. A set
is shuffled to a tile once, regardless of how many candidates it has there, so a family of ``n`` texts based on one
template shuffles about ``n * n / 1000`` sets instead of ``n * n``, and candidate pairs are never shuffled. Within a
tile, partial overlaps are counted per fragment and summed per pair. Sets that can no longer reach the threshold are
pruned after each fragment.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rubric_spark import runtime
from rubric_spark.llm.batches import ragged_indices
from rubric_spark.operators.joins import lookup_join, salted_join

# Fixed cost per set in addition to its shingles. This bounds the sets per block, and therefore the pairs per tile.
_SET_OVERHEAD_BYTES = 2048
# Unrelated sets do not benefit from sharing a block, so small families use blocks of this fraction of the full size.
_SMALL_SET_FRACTION = 1 / 8
# A shingle shared by more than this fraction of a tile's pairs is cheaper to count with matrix multiplication.
_DENSE_FRACTION = 1 / 256
_SHINGLES_AT_ONCE, _PAIRS_AT_ONCE = 2048, 1 << 20


def assign_blocks(sets: DataFrame, block_bytes: int) -> DataFrame:
    """Add a ``block`` column to the stored sets, placing each ``family`` in as few blocks as possible."""
    family_sizes = sets.groupBy("family").agg(
        F.sum(8 * F.col("n_shared") + _SET_OVERHEAD_BYTES).alias("load")
    )
    total_bytes = (
        sets.agg(F.sum(8 * F.col("n_shared") + _SET_OVERHEAD_BYTES)).first()[0] or 1
    )
    large_families = runtime.materialize(
        family_sizes.filter(F.col("load") > _SMALL_SET_FRACTION * block_bytes),
        "families",
    )
    dedicated_block = F.xxhash64(
        "family", F.pmod(F.xxhash64("node"), F.ceil(F.col("load") / block_bytes))
    )
    shared_block = F.pmod(
        F.xxhash64("family"),
        F.lit(math.ceil(total_bytes / (_SMALL_SET_FRACTION * block_bytes))),
    )
    joined_df = lookup_join(sets, large_families, ["family"], "node", "left")
    return joined_df.withColumn(
        "block", F.when(F.col("load").isNull(), shared_block).otherwise(dedicated_block)
    ).drop("load")


def links_in_tiles(
    visits: DataFrame, sets: DataFrame, ratio: Fraction, every_link: bool
) -> DataFrame:
    """Return the similar pairs ``(a, b)`` within each tile.

    Each row of ``visits`` assigns a ``node`` to the tile formed by its own ``block`` and the ``visited`` block.

    If ``every_link`` is true, return all pairs with their ``overlap`` and ``jaccard`` similarity. Otherwise each tile
    emits at most one edge per set, which is enough to preserve its connected components.
    """
    block_cols = ("block", "visited")
    node_type = sets.schema["node"].dataType
    visits = visits.select(
        "node",
        "block",
        F.least(*block_cols).alias("low"),
        F.greatest(*block_cols).alias("high"),
    )
    candidate_sets = sets.join(
        visits.select("node").distinct(), "node", "left_semi"
    ).select("node", "n_shingles", "segments")
    tiles = salted_join(
        visits.withColumn("lot", F.xxhash64("low", "high")),
        candidate_sets,
        ["node"],
        "lot",
    )

    def find_tile_edges(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().to_batches()[0]
        sides = [
            np.flatnonzero(pc.equal(rows["block"], rows[block_col]))
            for block_col in ("low", "high")
        ]
        sizes = rows["n_shingles"].to_numpy()
        a, b, overlap = _find_similar_pairs(rows["segments"], sizes, *sides, ratio)
        metrics = (
            {"overlap": overlap, "jaccard": overlap / (sizes[a] + sizes[b] - overlap)}
            if every_link
            else {}
        )
        a, b = (a, b) if every_link else _spanning_edges(a, b, len(rows))
        return pa.table(
            {"a": rows["node"].take(a), "b": rows["node"].take(b), **metrics}
        )

    schema = StructType().add("a", node_type).add("b", node_type)
    schema = (
        schema.add("overlap", "long").add("jaccard", "double") if every_link else schema
    )
    partitioned_tiles = tiles.repartition(
        runtime.estimate_task_slots(sets.sparkSession), "low", "high"
    )
    return partitioned_tiles.groupBy("low", "high").applyInArrow(
        find_tile_edges, schema
    )


def _find_similar_pairs(
    segments: pa.ListArray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    ratio: Fraction,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ``left``/``right`` pairs that meet the Jaccard threshold ``ratio``, with their overlaps."""
    flat_segments = segments.flatten()
    is_self_join = np.array_equal(left, right)
    lengths = flat_segments.value_lengths().to_numpy().reshape(len(sizes), -1)
    suffix_lengths = lengths[:, ::-1].cumsum(axis=1, dtype=np.int32)[:, ::-1]

    def required_overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return -(
            (sizes[a] + sizes[b])
            * -ratio.numerator
            // (ratio.numerator + ratio.denominator)
        )

    deficit = required_overlap(left[:, None], right).astype(np.int32)
    for fragment, remaining in enumerate(suffix_lengths.T):
        is_candidate = (
            deficit <= np.minimum(remaining[left, None], remaining[right])
        ) & (left[:, None] != right)
        rows = is_candidate.any(axis=1)
        columns = is_candidate.any(axis=0)
        left, right, deficit = (
            left[rows],
            right[columns],
            deficit[rows].compress(columns, axis=1),
        )
        deficit -= _partial_overlaps(
            *(
                flat_segments.take(side * lengths.shape[1] + fragment)
                for side in (left, right)
            )
        )
    rows, columns = np.nonzero(
        (deficit <= 0) & (left[:, None] < right if is_self_join else True)
    )
    return (
        left[rows],
        right[columns],
        required_overlap(left[rows], right[columns]) - deficit[rows, columns],
    )


def _partial_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return a matrix of intersection sizes between each ``left`` segment and each ``right`` segment."""
    (left_shingles, left_set_ids), (right_shingles, right_set_ids) = _sort_by_shingle(
        left
    ), _sort_by_shingle(right)
    match_start = right_shingles.searchsorted(left_shingles)
    match_stop = right_shingles.searchsorted(left_shingles, "right")
    left_frequencies = left_shingles.searchsorted(
        left_shingles, "right"
    ) - left_shingles.searchsorted(left_shingles)
    counts = np.zeros((len(left), len(right)), np.int32)
    is_dense = left_frequencies * (match_stop - match_start) > max(
        _DENSE_FRACTION * counts.size, 16
    )

    match_counts = (match_stop - match_start) * ~is_dense
    batch_bounds = np.searchsorted(
        np.cumsum(match_counts),
        np.arange(_PAIRS_AT_ONCE, match_counts.sum(), _PAIRS_AT_ONCE),
    )
    for entries in np.split(np.arange(len(match_counts)), batch_bounds):
        entry_indices, offsets = ragged_indices(match_counts[entries])
        flat_indices = (
            left_set_ids[entries][entry_indices] * len(right)
            + right_set_ids[match_start[entries][entry_indices] + offsets]
        )
        np.add.at(counts.ravel(), flat_indices, np.int32(1))
    dense_shingles = np.unique(left_shingles[is_dense])
    for start in range(0, len(dense_shingles), _SHINGLES_AT_ONCE):
        chunk = dense_shingles[start : start + _SHINGLES_AT_ONCE]
        left_matrix = _build_incidence_matrix(
            left_shingles, left_set_ids, len(left), chunk
        )
        counts += (
            left_matrix
            @ _build_incidence_matrix(
                right_shingles, right_set_ids, len(right), chunk
            ).T
        ).astype(np.int32)
    return counts


def _sort_by_shingle(segments: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    shingles = segments.flatten().to_numpy()
    order = np.argsort(shingles)
    return shingles[order], pc.list_parent_indices(segments).to_numpy()[order]


def _build_incidence_matrix(
    shingles: np.ndarray, set_ids: np.ndarray, count: int, target_shingles: np.ndarray
) -> np.ndarray:
    """Build a matrix with one row per set and one column per target shingle, with 1 where the set contains it."""
    starts = shingles.searchsorted(target_shingles)
    columns, offsets = ragged_indices(
        shingles.searchsorted(target_shingles, "right") - starts
    )
    matrix = np.zeros((count, len(target_shingles)), np.float32)
    matrix[set_ids[starts[columns] + offsets], columns] = 1
    return matrix


def _spanning_edges(
    a: np.ndarray, b: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root set to its root, the lowest-indexed set in its connected component."""
    roots = np.arange(count)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    non_roots = np.flatnonzero(roots != np.arange(count))
    return non_roots, roots[non_roots]
