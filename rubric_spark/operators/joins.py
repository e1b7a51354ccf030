"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.operators.columns import named, make_unique_column_name

# Maximum number of keys to salt, which caps the broadcast hot-key table at 160 kB. Any key beyond this limit
# accounts for less than 0.01% of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 500
_SALTS_PER_SLOT = 8
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``keys`` is small. Runs a count, so pass a narrow, materialized or cached DataFrame."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys


def salt_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    salt_col: str,
    sized_by: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col`` to both sides of a join, for use as an additional join key.

    Rows with a hot key are distributed across several salts by hashing ``spread_by``, and the matching ``lookup``
    rows are replicated once per salt. Other keys get salt 0 and are not replicated. If given, ``sized_by`` is used
    to count key frequencies; it should be a cheaper table with roughly the same keys as ``rows``. The frequencies
    affect only partition balance, not the join result.
    """
    key_hash = F.xxhash64(*on)
    hot_key_col, salt_count_col = (
        make_unique_column_name(prefix, rows, lookup) for prefix in ("hot_key", "salts")
    )
    max_salts = _SALTS_PER_SLOT * runtime.estimate_task_slots(rows.sparkSession)
    hot_keys = (
        (rows if sized_by is None else sized_by)
        .groupBy(key_hash.alias(hot_key_col))
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), hot_key_col)
        .limit(MAX_HOT_KEYS)
        .select(
            hot_key_col,
            F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(max_salts)).alias(
                salt_count_col
            ),
        )
    )
    num_salts = F.coalesce(F.col(salt_count_col), F.lit(1))

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys), key_hash == F.col(hot_key_col), "left")
            .withColumn(salt_col, salt_expr)
            .drop(*hot_keys.columns)
        )

    hashed_salt = F.pmod(F.xxhash64(named(spread_by)), num_salts)
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return add_salt(rows, hashed_salt), add_salt(lookup, exploded_salts)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting the hot keys of ``rows``. Supports inner, left, semi and anti joins.

    The join keys must have the same types on both sides.
    """
    salt_col = make_unique_column_name("salt", rows, lookup)
    left, right = salt_hot_keys(rows, lookup, on, spread_by, salt_col, sized_by)
    return left.join(right, [*on, salt_col], how).drop(salt_col)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join a narrow, materialized lookup table: broadcast it if its row count is small, else use :func:`salted_join`."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, spread_by, how, sized_by)
