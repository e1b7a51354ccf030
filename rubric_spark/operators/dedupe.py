"""Deduplication by ID.

Keys are compared exactly, and all nulls count as one key. The row to keep is found by aggregation, so partial
aggregation reduces an ID that is resent millions of times to one row per task before the shuffle. Joins back to the
input use the ingest sequence number, which is unique, so they cannot be skewed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.functions.text import normalize
from rubric_spark.operators.columns import (
    quoted,
    require_columns,
    unpivot_columns,
    make_unique_column_name,
)
from rubric_spark.operators.joins import salted_join

# Maximum number of duplicate sequence numbers (8 bytes each) to broadcast.
MAX_LISTED_DUPLICATES = 3_000_000


def keep_first(
    rows: DataFrame, key: str = "response_id", order: str = "ingest_seq"
) -> DataFrame:
    """Return the first row for each key by ``order``, which must be a non-null, unique column.

    Uses a semi-join on each key's first sequence number, so downstream filters are pushed down to the scan and
    unused text columns are never shuffled.
    """
    return _join_first_occurrences(rows, key, order, "left_semi")


def deduplicate_in_place(
    rows: DataFrame, key: str = "response_id", order: str = "ingest_seq"
) -> DataFrame:
    """Deduplicate like :func:`keep_first`, optimized for jobs that need every column.

    The duplicates' sequence numbers are computed eagerly from the key and order columns. Unless there are more than
    ``MAX_LISTED_DUPLICATES``, they are broadcast, so no text is shuffled or sorted.
    """
    return _filter_by_duplicate_ids(rows, key, order, removed=False)


def later_duplicates(
    rows: DataFrame, key: str = "response_id", order: str = "ingest_seq"
) -> DataFrame:
    """Return the rows that :func:`keep_first` removes, using the same strategy as :func:`deduplicate_in_place`."""
    return _filter_by_duplicate_ids(rows, key, order, removed=True)


def _filter_by_duplicate_ids(
    rows: DataFrame, key: str, order: str, removed: bool
) -> DataFrame:
    dup_seq_col = make_unique_column_name("later", rows)
    duplicates = (
        _join_first_occurrences(rows, key, order, "left_anti")
        .select(F.col(order).alias(dup_seq_col))
        .distinct()
    )
    duplicates = runtime.materialize(duplicates, "duplicates")
    if duplicates.count() > MAX_LISTED_DUPLICATES:
        return _join_first_occurrences(
            rows, key, order, "left_anti" if removed else "left_semi"
        )
    joined = rows.join(
        F.broadcast(duplicates), F.col(order) == F.col(dup_seq_col), "left"
    )
    is_first = F.col(dup_seq_col).isNull() & F.col(order).isNotNull()
    return joined.filter(~is_first if removed else is_first).drop(dup_seq_col)


def _join_first_occurrences(
    rows: DataFrame, key: str, order: str, how: str
) -> DataFrame:
    require_columns(rows, key, order)
    first_occurrences = rows.groupBy(key).agg(F.min(order).alias(order)).select(order)
    return rows.join(first_occurrences, order, how).select(*map(quoted, rows.columns))


def deduplicate_with_counts(
    rows: DataFrame,
    key: str = "response_id",
    order: str = "ingest_seq",
    count_col: str | None = None,
) -> DataFrame:
    """Deduplicate like :func:`keep_first` in one aggregation, optionally adding each key's row count as ``count_col``.

    Best for jobs that only need a few narrow columns downstream. Compute text metrics first to avoid shuffling text.
    """
    require_columns(rows, key, order)
    # One aggregate per column, rather than one over a struct, lets Spark prune unused columns.
    first_values = [
        F.min_by(quoted(name), order).alias(name)
        for name in rows.columns
        if name != key
    ]
    count_cols = [count_col] if count_col else []
    deduplicated = rows.groupBy(key).agg(
        *first_values, *[F.count("*").alias(name) for name in count_cols]
    )
    return deduplicated.select(*map(quoted, rows.columns), *count_cols)


def flag_first_occurrence(
    rows: DataFrame, key: str = "response_id", order: Sequence[str] = ("ingest_seq",)
) -> DataFrame:
    """Add ``is_kept``, true for each key's first row. The ``order`` columns must be non-null and jointly unique."""
    require_columns(rows, key, *order)
    first_occurrences = (
        rows.groupBy(key)
        .agg(F.min(F.struct(*order)).alias("first"))
        .select("first.*", F.lit(True).alias("_kept"))
    )
    joined = rows.join(first_occurrences, list(order), "left")
    return joined.select(
        *map(quoted, rows.columns), F.col("_kept").isNotNull().alias("is_kept")
    )


def keep_latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by the ``order`` columns, treating null as oldest."""
    return _one_per_key(rows, keys, order, F.max_by)


def keep_earliest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key by the ``order`` columns."""
    return _one_per_key(rows, keys, order, F.min_by)


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = F.struct(*[quoted(name) for name in rows.columns if name not in keys])
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(payload, F.struct(*order)).alias("_picked")
    )
    return deduplicated.select(*keys, "_picked.*").select(*map(quoted, rows.columns))


def find_conflicts(responses: DataFrame) -> DataFrame:
    """For each duplicated ID, count the removed rows that differ from the kept row in text, score, prompt or student.

    A row matches the kept row when it has the first-seen value, so two aggregations are enough and no row-by-row
    comparison is needed. Text is normalized only for duplicated IDs, and is compared by SHA-256 hash.
    """
    # Wrap the ID in a struct to make the join null-safe.
    keyed = responses.withColumn("_id", F.struct("response_id"))
    duplicate_ids = (
        keyed.groupBy("_id").count().filter(F.col("count") > 1).select("_id")
    )
    duplicates = salted_join(keyed, duplicate_ids, ["_id"], "ingest_seq", "left_semi")
    compare_cols = {
        "n_other_text": F.col("text_digest"),
        "n_other_score": F.col("human_score").cast("string"),
        "n_other_prompt": F.col("prompt_id"),
        "n_other_student": F.col("student_id"),
    }
    value_counts = (
        duplicates.withColumn(
            "text_digest", F.sha2(normalize(F.col("response_text")), 256)
        )
        .select(
            "response_id",
            "ingest_seq",
            unpivot_columns("measure", "value", compare_cols),
        )
        .groupBy("response_id", "measure", "value")
        .agg(F.count("*").alias("n"), F.min("ingest_seq").alias("first_seq"))
    )
    measure = F.col("measure")
    total = F.sum(F.when(measure == "n_other_text", F.col("n")))
    conflict_counts = [
        (total - F.min_by("n", F.when(measure == name, F.col("first_seq")))).alias(name)
        for name in compare_cols
    ]
    return (
        value_counts.groupBy("response_id")
        .agg(
            F.min("first_seq").alias("kept_seq"),
            (total - 1).alias("n_removed"),
            *conflict_counts,
        )
        .select(
            "kept_seq",
            "response_id",
            "n_removed",
            *compare_cols,
            (F.greatest(*compare_cols) > 0).alias("has_conflict"),
        )
    )
