"""Streaming monitors for input quality and model agreement. State grows with the number of days, not rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rubric_spark.config import QualityConfig
from rubric_spark.operators.agreement import (
    SLICE_METRICS,
    agreement,
    filter_complete_pairs,
    compute_confusion_counts,
)
from rubric_spark.operators.columns import require_columns
from rubric_spark.operators.quality import add_quality_flags, build_flag_aggregates
from rubric_spark.sources.store import Load, Table
from rubric_spark.streaming.feeds import SMALL_STATE_CONF, store_batches


def daily_quality(spark: SparkSession, output: str) -> Table:
    """Return the table that :func:`monitor_quality` maintains under ``output``."""
    return Table(spark, f"{output}/daily_quality")


def monitor_quality(
    responses: DataFrame,
    output: str,
    config: QualityConfig = QualityConfig(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain :func:`daily_quality`: flag counts and review rate per creation date, including the null date."""
    require_columns(responses, "created_ts")
    created_date = F.col("created_ts").cast("date").alias("created_date")
    daily_df = (
        add_quality_flags(responses, config)
        .groupBy(created_date)
        .agg(*build_flag_aggregates())
    )
    table = daily_quality(responses.sparkSession, output)
    return store_batches(
        daily_df, table.replace, table, output, every, "complete", SMALL_STATE_CONF
    )


def rolling_agreement(spark: SparkSession, output: str) -> Table:
    """Return the table that :func:`monitor_agreement` maintains under ``output``."""
    return Table(spark, f"{output}/rolling_agreement")


def monitor_agreement(
    predictions: DataFrame, output: str, days: int = 7, every: str | None = None
) -> StreamingQuery:
    """Maintain :func:`rolling_agreement`: each model's agreement over windows of ``days`` days, sliding daily.

    The state is one confusion matrix per model and day; only these counts are replicated across overlapping windows.
    """
    require_columns(predictions, "scored_ts")
    if days < 1:
        raise ValueError("A period must be at least one day long")
    pairs_df = (
        filter_complete_pairs(predictions)
        .withColumn("day", F.col("scored_ts").cast("date"))
        .dropna(subset="day")
    )
    table = rolling_agreement(predictions.sparkSession, output)

    def write_batch(daily_df: DataFrame, load: Load) -> None:
        group_cols = ["model_name", "period_start"]
        window_starts = F.array(*[F.date_sub("day", offset) for offset in range(days)])
        windowed_df = daily_df.withColumn("period_start", F.explode(window_starts))
        table.replace(
            agreement(windowed_df, group_cols, weight="n").select(
                *group_cols, *SLICE_METRICS, "mean_error"
            ),
            load,
        )

    counts_df = compute_confusion_counts(pairs_df, ["model_name", "day"])
    return store_batches(
        counts_df, write_batch, table, output, every, "complete", SMALL_STATE_CONF
    )
