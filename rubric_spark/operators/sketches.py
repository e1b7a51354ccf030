"""Single-pass, low-memory estimates for choosing limits and split sizes ahead of a run.

Each scan task builds its own sketches. They are merged in two stages so that no single task has to merge them all.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rubric_spark.operators.columns import (
    cast_to_strings,
    named,
    require_columns,
    unpivot_columns,
)

_NUM_MERGE_BUCKETS = 256


def compute_length_percentiles(
    df: DataFrame, lengths: Mapping[str, Column], percentiles: Sequence[int]
) -> DataFrame:
    """Return the nearest-rank percentile of the ``n`` non-null lengths for each ``measure`` and ``pct``.

    Lengths have low cardinality, so a full histogram serves as the sketch and ``estimate`` is exact.
    """
    histogram = (
        df.select(unpivot_columns("measure", "length", lengths))
        .dropna()
        .groupBy("measure", "length")
        .count()
    )
    measure_window = Window.partitionBy("measure")
    return (
        histogram.withColumn("n", F.sum("count").over(measure_window))
        .withColumn("up_to_here", F.sum("count").over(measure_window.orderBy("length")))
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter(F.col("up_to_here") * 100 >= F.col("n") * F.col("pct"))
        .groupBy("measure", "pct", "n")
        .agg(F.min("length").alias("estimate"))
    )


def estimate_distinct_by_week(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str = "created_ts",
    precision_bits: int = 14,
) -> DataFrame:
    """Estimate weekly and cumulative distinct counts for each key column. Weeks start on Monday.

    Cumulative counts merge the weekly HyperLogLog sketches. The default precision has a relative error of about 0.8%.
    """
    require_columns(df, time_col, *key_cols)
    day = named(time_col).cast("date")
    # Hash the keys first, because the sketch ignores empty strings.
    hashes = {
        name: F.when(named(name).isNotNull(), F.xxhash64(named(name)))
        for name in key_cols
    }
    weekly_sketches = (
        df.filter(named(time_col).isNotNull())
        .select(
            F.date_sub(day, F.weekday(day)).alias("week_start"),
            unpivot_columns("key_column", "key", hashes),
        )
        .groupBy("week_start", "key_column", _merge_bucket_column())
        .agg(
            F.count("key").alias("n_filled"),
            F.hll_sketch_agg("key", precision_bits).alias("sketch"),
        )
        .groupBy("week_start", "key_column")
        .agg(
            F.sum("n_filled").alias("n_filled"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("key_column").orderBy("week_start")
    )
    return weekly_sketches.withColumns(
        {
            "distinct_in_week": F.hll_sketch_estimate("sketch"),
            "distinct_so_far": F.hll_sketch_estimate(cumulative_sketch),
        }
    ).drop("sketch")


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.001
) -> DataFrame:
    """Return the values, including null, that occur in at least ``min_share`` of the rows, with estimated counts.

    One frequent-items sketch per column avoids shuffling all distinct values. It is sized so that counts are
    overestimated by at most a quarter of that share, and never underestimated.
    """
    require_columns(df, *columns)
    num_candidates = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(11 / min_share)
    return (
        df.select(unpivot_columns("column_name", "value", cast_to_strings(*columns)))
        .groupBy("column_name", _merge_bucket_column())
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .select(
            "column_name",
            "n",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {num_candidates})")),
        )
        .filter(F.col("count") >= F.col("n") * min_share)
        .select(
            "column_name",
            F.col("item").alias("value_text"),
            F.col("count").alias("estimate"),
        )
    )


def _merge_bucket_column() -> Column:
    return (F.spark_partition_id() % _NUM_MERGE_BUCKETS).alias("merger")
