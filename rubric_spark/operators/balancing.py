"""Assign keys with skewed row counts to parts of given target sizes, using first-fit packing.

Keys are scanned in a seeded pseudo-random order, and each part takes every key that still fits. Rather than going
key by key, size histograms locate the first key that does not fit, and all earlier keys are selected at once. The
scan then resumes over the keys small enough for the remaining capacity, which shrinks quickly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.functions.ordering import SHUFFLE_KEY_BITS, shuffle_key
from rubric_spark.operators.columns import named, require_columns

_BUCKET_BITS = 12
_SHUFFLE_KEY_LIMIT = 1 << SHUFFLE_KEY_BITS


def assign_keys_to_parts(
    df: DataFrame,
    key_col: str,
    get_target_sizes: Callable[[int], Mapping[str, int]],
    seed: int,
) -> DataFrame:
    """Return the ``key`` and ``part`` of each assigned non-null key. The result is independent of input row order.

    ``get_target_sizes`` maps the number of rows with a non-null key to each part's target size. Parts are filled in
    that order, each until no remaining key fits. A part that would be empty then gets the smallest unassigned key,
    even if that exceeds its target.
    """
    require_columns(df, key_col)
    key_sizes_df = (
        df.groupBy(named(key_col).alias("key")).agg(F.count("*").alias("size")).dropna()
    )
    with runtime.cached(
        key_sizes_df.withColumn("place", shuffle_key(F.col("key"), seed))
    ) as keys_df:
        part, empty_parts = F.lit(None).cast("string"), []
        for part_name, target_size in get_target_sizes(
            keys_df.agg(F.sum("size")).first()[0] or 0
        ).items():
            is_selected, selected_rows = _select_keys_first_fit(
                keys_df.filter(part.isNull()), target_size
            )
            part = F.coalesce(part, F.when(is_selected, part_name))
            empty_parts += [] if selected_rows else [part_name]
        smallest_keys = (
            keys_df.filter(part.isNull())
            .orderBy("size", "place")
            .take(len(empty_parts))
            if empty_parts
            else []
        )
        for part_name, key_row in zip(empty_parts, smallest_keys):
            part = F.coalesce(part, F.when(F.col("place") == key_row.place, part_name))
        return runtime.materialize(
            keys_df.select("key", part.alias("part")).dropna(), "parts"
        )


def _select_keys_first_fit(keys_df: DataFrame, target_size: int) -> tuple[Column, int]:
    """Return a predicate matching the keys selected by first fit, and their total row count."""
    is_selected = F.lit(False)
    capacity = target_size
    start = 0
    while capacity and start < _SHUFFLE_KEY_LIMIT:
        is_candidate = (F.col("place") >= start) & (F.col("size") <= capacity)
        cutoff, selected_rows = _find_capacity_cutoff(
            keys_df.filter(is_candidate), capacity
        )
        is_selected |= is_candidate & (F.col("place") < cutoff)
        capacity = capacity - selected_rows
        start = cutoff + 1
    return is_selected, target_size - capacity


def _find_capacity_cutoff(
    keys_df: DataFrame, capacity: int, shift_bits: int = SHUFFLE_KEY_BITS - _BUCKET_BITS
) -> tuple[int, int]:
    """Return the first ``place`` where the cumulative size exceeds ``capacity``, and the row count before it."""
    buckets_df = keys_df.groupBy(F.shiftright("place", shift_bits)).agg(
        F.min("place"), F.max("place"), F.sum("size")
    )
    selected_rows = 0
    for _, low, high, size in sorted(buckets_df.collect()):
        if selected_rows + size <= capacity:
            selected_rows += size
        elif low == high:
            return low, selected_rows
        else:
            bucket_keys_df = keys_df.filter(F.col("place").between(low, high))
            cutoff, additional_rows = _find_capacity_cutoff(
                bucket_keys_df, capacity - selected_rows, shift_bits - _BUCKET_BITS
            )
            return cutoff, selected_rows + additional_rows
    return _SHUFFLE_KEY_LIMIT, selected_rows
