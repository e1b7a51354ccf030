"""Exact global ranking without moving all rows to a single partition."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rubric_spark import runtime

# Buckets with more keys than this are subdivided instead of sorted.
SORT_LIMIT = 20_000
# Each subdivision produces about 2**12 buckets.
_BUCKET_BITS = 12
# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33
# Enough bits for a double's full mantissa, even if rounding makes the computed exponent one too large.
_DIGIT_BITS = 54


class _HistogramBucket(NamedTuple):
    """A contiguous key range, with its row count and the minimum and maximum of each key column."""

    size: int
    lows: tuple[int, ...]
    highs: tuple[int, ...]


def assign_parts_by_rank(
    rows: DataFrame,
    order: Sequence[Column],
    get_part_sizes: Callable[[int], Sequence[int]],
    coarse_bits: int,
) -> Column:
    """Split rows by rank into consecutive parts of exact sizes, and return an expression for the 0-based part index.

    ``order`` must contain non-null integer columns, and ``get_part_sizes`` maps the row count to the part sizes.
    Boundary keys are located with a histogram that ignores the lowest ``coarse_bits`` bits of the first key. Only
    buckets that contain a boundary are subdivided, using later keys to break ties. No input rows are shuffled, and
    the result only compares against literals, so applying it needs no join.
    """
    key_cols = [
        key.cast("long").alias(f"key_{index}") for index, key in enumerate(order)
    ]
    with runtime.cached(rows.select(*key_cols)) as keys:
        buckets = _compute_histogram(keys, 0, coarse_bits)
        total = sum(bucket.size for bucket in buckets)
        offsets = [
            position
            for position in accumulate(get_part_sizes(total))
            if position < total
        ]
        boundaries = runtime.run_concurrently(
            rows.sparkSession, partial(_find_key_at_position, keys, buckets), offsets
        )
    return sum(
        (_is_at_or_after(order, boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )


def find_nth_smallest(
    rows: DataFrame, value: Column, get_rank: Callable[[int], int]
) -> tuple[int, float | None]:
    """Return the row count and the exact value at the 1-based rank ``get_rank(count)``, or None if out of range.

    Values must be finite and non-negative. They are decomposed into an integer binary exponent and mantissa, so the
    histogram search from :func:`assign_parts_by_rank` applies.
    """
    exponent = F.floor(
        F.log2(F.greatest(value.cast("double"), F.lit(sys.float_info.min)))
    )
    mantissa = (value / F.pow(2.0, exponent) * 2.0**_DIGIT_BITS).cast("long")
    with runtime.cached(
        rows.select(exponent.alias("exponent"), mantissa.alias("digits"))
    ) as keys:
        buckets = _compute_histogram(keys, 0, 0)
        total = sum(bucket.size for bucket in buckets)
        if not 1 <= get_rank(total) <= total:
            return total, None
        nth_exponent, nth_mantissa = _find_key_at_position(
            keys, buckets, get_rank(total) - 1
        )
    return total, math.ldexp(nth_mantissa, nth_exponent - _DIGIT_BITS)


def _compute_histogram(
    keys: DataFrame, column: int, ignored_bits: int
) -> list[_HistogramBucket]:
    histogram = keys.groupBy(
        F.shiftright(keys.columns[column], ignored_bits).alias("bucket")
    ).agg(
        F.count("*").alias("size"),
        F.array(*map(F.min, keys.columns)).alias("lows"),
        F.array(*map(F.max, keys.columns)).alias("highs"),
    )
    return [
        _HistogramBucket(row.size, tuple(row.lows), tuple(row.highs))
        for row in sorted(histogram.collect())
    ]


def _find_key_at_position(
    keys: DataFrame, buckets: list[_HistogramBucket], position: int
) -> tuple[int, ...]:
    for bucket in buckets:
        if position < bucket.size:
            break
        position -= bucket.size
    ranges = list(zip(keys.columns, bucket.lows, bucket.highs, strict=True))
    bucket_keys = keys
    for name, low, high in ranges:
        bucket_keys = bucket_keys.filter(F.col(name).between(low, high))
    if bucket.size <= SORT_LIMIT:
        return tuple(bucket_keys.orderBy(*keys.columns).offset(position).first())
    for column, (_, low, high) in enumerate(ranges):
        if low < high:
            sub_buckets = _compute_histogram(
                bucket_keys, column, max((high - low).bit_length() - _BUCKET_BITS, 0)
            )
            return _find_key_at_position(keys, sub_buckets, position)
    return bucket.lows


def _is_at_or_after(order: Sequence[Column], key: Sequence[int]) -> Column:
    if len(order) == 1:
        return order[0] >= key[0]
    return (order[0] > key[0]) | (
        (order[0] == key[0]) & _is_at_or_after(order[1:], key[1:])
    )


def add_row_numbers(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add consecutive 1-based row numbers, sorted by the ``order`` columns, which must be jointly unique.

    Rows are range-partitioned and numbered within each partition, then offset by the sizes of the preceding
    partitions. The sorted rows are materialized first so that both steps see the same partition boundaries.
    """
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    materialized = runtime.materialize(
        partitioned.withColumn(name, F.monotonically_increasing_id()), "numbered"
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    partition_sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return materialized.withColumn(
        name, offset_array[partition_id] + F.col(name).bitwiseAND(2**_ROW_BITS - 1)
    )


def top_k_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    name: str = "rank_no",
) -> DataFrame:
    """Return the top ``k`` rows of each group with their 1-based rank. ``order`` must not produce ties.

    Spark's window group limit keeps only ``k`` rows per group in each task before the shuffle, so skewed groups are
    safe. That optimization does not apply to large ``k``, so in that case salted subgroups are reduced first.
    """

    def take_top_k(df: DataFrame, partition_cols: Sequence[Column | str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn(name, row_number).filter(F.col(name) <= k)

    spark = rows.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rows = take_top_k(
            rows,
            [
                *by,
                F.pmod(
                    F.xxhash64(*rows.columns), F.lit(runtime.estimate_task_slots(spark))
                ),
            ],
        )
    return take_top_k(rows, by)
