"""Streaming queries. Each replays a stored table in micro-batches and reads the output once all input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rubric_spark.operators.tokenization import IDS, MASK
from rubric_spark.plans.ingest import get_intake_table
from rubric_spark.queries.inputs import save_main_scorer, save_transformer_scorer
from rubric_spark.runtime import scratch_path
from rubric_spark.sources.readers import table_path
from rubric_spark.sources.schemas import TABLES
from rubric_spark.sources.uploads import loaded_rows
from rubric_spark.streaming import intake, matching, monitors, scores
from rubric_spark.streaming.feeds import replay


def stream_ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of JSON Lines records exactly once and return the loaded responses."""
    output_path = scratch_path(spark, "upload-stream")
    intake.ingest_feed(
        _replay_table(spark, data_dir, "upload_records"), output_path
    ).awaitTermination()
    return loaded_rows(get_intake_table(spark, output_path).read()).drop("run_id")


def stream_prepare_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and tokenize each row of the next delivery as it arrives."""
    output_path = scratch_path(spark, "preparation-stream")
    intake.prepare_feed(
        _replay_table(spark, data_dir, "new_responses"), output_path
    ).awaitTermination()
    prepared_df = intake.read_prepared(spark, output_path)
    return prepared_df.select(
        "ingest_seq", "response_id", "needs_review", "model_text", IDS, MASK
    )


def stream_dedupe_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream by ``response_id``, keeping the first row and counting the duplicates removed."""
    output_path = scratch_path(spark, "dedupe-stream")
    intake.dedupe_feed(
        _replay_table(spark, data_dir, "responses"), output_path
    ).awaitTermination()
    deduped_df = intake.read_deduplicated(spark, output_path)
    return deduped_df.select(
        "ingest_seq",
        "response_id",
        "prompt_id",
        "response_text",
        "created_ts",
        "n_removed",
    )


def stream_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flag counts and the review rate per creation date, updating them as late data arrives."""
    output_path = scratch_path(spark, "quality-stream")
    monitors.monitor_quality(
        _replay_table(spark, data_dir, "responses"), output_path
    ).awaitTermination()
    return monitors.daily_quality(spark, output_path).read()


def stream_rolling_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's agreement metrics over a seven-day sliding window to detect drift."""
    output_path = scratch_path(spark, "agreement-stream")
    monitors.monitor_agreement(
        _replay_table(spark, data_dir, "predictions"), output_path
    ).awaitTermination()
    return monitors.rolling_agreement(spark, output_path).read()


def stream_pool_chunk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool a stream of chunk scores per response and flag gaps in the chunks received."""
    output_path = scratch_path(spark, "pooling-stream")
    scores.pool_feed(
        _replay_table(spark, data_dir, "chunk_scores"), output_path
    ).awaitTermination()
    return scores.read_pooled_scores(spark, output_path)


def stream_match_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming responses to predictions made within two days, keeping unmatched responses."""
    output_path = scratch_path(spark, "matching-stream")
    responses_df = _replay_table(spark, data_dir, "responses")
    predictions_df = _replay_table(spark, data_dir, "predictions")
    matching.match_feeds(responses_df, predictions_df, output_path).awaitTermination()
    return matching.read_matches(spark, output_path)


def stream_score_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each row of the next delivery as it arrives, routing flagged or low-confidence rows to human review."""
    return _run_streaming_scoring(spark, data_dir, save_main_scorer(spark, data_dir))


def stream_score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and route the stream with the registry's fine-tuned transformer. Logits match those of batch scoring."""
    return _run_streaming_scoring(
        spark, data_dir, save_transformer_scorer(spark, data_dir)
    )


def _run_streaming_scoring(
    spark: SparkSession, data_dir: str, model_path: str
) -> DataFrame:
    output_path = scratch_path(spark, "scoring-stream")
    scores.score_feed(
        model_path, _replay_table(spark, data_dir, "new_responses"), output_path
    ).awaitTermination()
    return scores.read_scored(spark, output_path).drop("model_name", "model_id")


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay(spark, table_path(data_dir, table), TABLES[table])
