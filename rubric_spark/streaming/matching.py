"""Join streaming predictions to the streaming responses they scored."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rubric_spark import runtime
from rubric_spark.functions.ordering import time_key
from rubric_spark.operators.columns import require_columns
from rubric_spark.operators.evaluation import is_publishable
from rubric_spark.operators.joins import salt_hot_keys
from rubric_spark.sources.store import Load, Table
from rubric_spark.streaming.feeds import store_batches

# Broadcast a batch's ids if it has at most this many rows (up to 16 MB of hashes).
MAX_BROADCAST_IDS = 2_000_000
# A batch covering more periods than this, such as a multi-year backfill, is joined with the full log without pruning.
MAX_LISTED_PERIODS = 1_000


def match_feeds(
    responses: DataFrame,
    predictions: DataFrame,
    output: str,
    within: timedelta = timedelta(hours=48),
    every: str | None = None,
) -> StreamingQuery:
    """Join each response row to the predictions for its id made between its creation time and ``within`` later.

    Either side may arrive first, with any delay. A stream-stream outer join would drop rows that arrive behind its
    watermark, so ids and event times are instead logged in ``arrivals``, partitioned into periods of length
    ``within``, and each batch reads only the relevant partitions. A response without a match is stored as unmatched
    until a match supersedes it.
    """
    if within <= timedelta(0):
        raise ValueError("within must be positive")
    span = within // timedelta(microseconds=1)
    spark = responses.sparkSession
    arrivals_table = Table(spark, f"{output}/arrivals", ["period"])
    matches_table = _match_table(spark, output)

    def select_with_event_time(
        rows: DataFrame, time_col: str, *columns: str
    ) -> DataFrame:
        require_columns(rows, "response_id", time_col, *columns)
        event_time = F.when(
            F.col(time_col).isNotNull(),
            time_key(F.col(time_col), rows.schema[time_col].dataType),
        )
        selected_df = rows.select("response_id", *columns, event_time.alias("time"))
        return selected_df.withColumn(
            "period", F.col("time") - F.pmod("time", F.lit(span))
        )

    def write_batch(batch: DataFrame, load: Load) -> None:
        with runtime.cached(batch):
            rows, matchable_df = batch.withColumn("is_new", F.lit(True)), batch.dropna(
                subset=["response_id", "time"]
            )
            if arrivals_table.exists():
                candidates_df = _possible_partners(
                    arrivals_table.read(), matchable_df, span
                )
                rows = rows.unionByName(
                    candidates_df.withColumn("is_new", F.lit(False))
                )
            with runtime.cached(rows):
                matches_table.append(_find_new_matches(rows, span), load)
            arrivals_table.append(matchable_df.hint("rebalance", "period"), load)

    publishable_df = predictions.filter(
        is_publishable() & F.col("scored_ts").isNotNull()
    )
    events_df = select_with_event_time(
        responses, "created_ts", "ingest_seq", "human_score"
    ).unionByName(
        select_with_event_time(
            publishable_df, "scored_ts", "prediction_id", "model_name", "y_pred"
        ),
        allowMissingColumns=True,
    )
    return store_batches(events_df, write_batch, arrivals_table, output, every)


def _possible_partners(logged: DataFrame, batch: DataFrame, span: int) -> DataFrame:
    """Prune the log to the batch's periods and adjacent ones. For a small batch, also filter by its response ids."""
    rows_per_period = dict(batch.groupBy("period").count().take(MAX_LISTED_PERIODS + 1))
    if len(rows_per_period) > MAX_LISTED_PERIODS:
        return logged
    candidate_periods = sorted(
        {period + offset for period in rows_per_period for offset in (-span, 0, span)}
    )
    pruned_df = logged.filter(F.col("period").isin(candidate_periods))
    if sum(rows_per_period.values()) > MAX_BROADCAST_IDS:
        return pruned_df
    id_hashes_df = batch.select(F.xxhash64("response_id").alias("id_hash"))
    return pruned_df.join(
        F.broadcast(id_hashes_df),
        F.xxhash64("response_id") == F.col("id_hash"),
        "left_semi",
    )


def _find_new_matches(rows: DataFrame, span: int) -> DataFrame:
    """Return the matches in which at least one side is new, plus any new unmatched responses."""
    responses = rows.filter(F.col("ingest_seq").isNotNull()).drop(
        "prediction_id", "model_name", "y_pred"
    )
    predictions = rows.filter(F.col("prediction_id").isNotNull()).select(
        "response_id",
        F.explode(F.array(F.col("period"), F.col("period") - span)).alias("period"),
        "prediction_id",
        "model_name",
        "y_pred",
        F.col("time").alias("scored_at"),
        F.col("is_new").alias("is_new_score"),
    )
    join_keys = ["response_id", "period"]
    left_df, right_df = salt_hot_keys(
        responses, predictions, join_keys, "ingest_seq", "response_salt"
    )
    right_df, left_df = salt_hot_keys(
        right_df,
        left_df,
        join_keys,
        "prediction_id",
        "score_salt",
        sized_by=predictions,
    )
    join_conditions = [
        *[
            F.col(f"written.{key}") == F.col(f"scored.{key}")
            for key in (*join_keys, "response_salt", "score_salt")
        ],
        (F.col("scored_at") - F.col("time")).between(0, span),
        F.col("is_new") | F.col("is_new_score"),
    ]
    return (
        left_df.alias("written")
        .join(right_df.alias("scored"), join_conditions, "left")
        .filter(F.col("is_new") | F.col("prediction_id").isNotNull())
        .select(
            "ingest_seq",
            "prediction_id",
            "written.response_id",
            "human_score",
            "model_name",
            "y_pred",
        )
    )


def read_matches(spark: SparkSession, output: str) -> DataFrame:
    """Read all matches found by :func:`match_feeds`, plus one row with a null prediction per unmatched response."""
    stored_df = _match_table(spark, output).read()
    matched_df = stored_df.filter(F.col("prediction_id").isNotNull())
    unmatched_df = stored_df.filter(F.col("prediction_id").isNull()).distinct()
    return matched_df.unionByName(
        unmatched_df.join(
            matched_df.select("ingest_seq").distinct(), "ingest_seq", "left_anti"
        )
    )


def _match_table(spark: SparkSession, output: str) -> Table:
    return Table(spark, f"{output}/matches")
