"""Queries for upload ingestion and incremental table loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubric_spark.config import PrepareConfig, PromptConfig, SplitConfig
from rubric_spark.plans.deliveries import (
    merge_delivery,
    publish_scores,
    record_lineage,
    screen_delivery,
)
from rubric_spark.plans.ingest import ingest
from rubric_spark.plans.prepare import run_upload_preparation
from rubric_spark.queries.inputs import DOCUMENT_COLUMNS
from rubric_spark.runtime import scratch_path
from rubric_spark.sources import uploads
from rubric_spark.sources.readers import read_responses, read_table, table_path
from rubric_spark.sources.schemas import RESPONSE_FIELDS

DELIVERIES = ("responses", "new_responses")

_INTAKE_COLUMNS = [
    *uploads.RECORD_KEY,
    "status",
    *RESPONSE_FIELDS.names,
    "flag_bad_timestamp",
]


def load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map ``documents`` to the response schema, generating the missing ``ingest_seq`` from file order."""
    responses_df = read_responses(
        spark, table_path(data_dir, "documents"), columns=DOCUMENT_COLUMNS
    )
    return responses_df.select("ingest_seq", *DOCUMENT_COLUMNS)


def validate_upload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required columns missing from each uploaded file, before ingestion."""
    return uploads.check_upload_columns(read_table(spark, data_dir, "upload_records"))


def ingest_json_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON Lines uploads as typed responses, quarantining malformed records."""
    parsed_df = uploads.parse_json_uploads(
        read_table(spark, data_dir, "upload_records")
    )
    return ingest(parsed_df, scratch_path(spark, "json-intake")).select(_INTAKE_COLUMNS)


def ingest_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV uploads as typed responses, rejecting files that are missing a required column."""
    parsed_df = uploads.parse_csv_uploads(read_table(spark, data_dir, "upload_records"))
    return ingest(parsed_df, scratch_path(spark, "csv-intake")).select(_INTAKE_COLUMNS)


def intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each uploaded file's records by status, plus those whose id already exists in the main delivery."""
    parsed_df = uploads.parse_uploads(read_table(spark, data_dir, "upload_records"))
    return uploads.summarize_intake(parsed_df, read_table(spark, data_dir, "responses"))


def prepare_from_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preparation directly on uploaded files in arrival order, with a chronological split."""
    config = PrepareConfig(
        prompt=PromptConfig(), tokenizer=None, split=SplitConfig(mode="time")
    )
    records_df = read_table(spark, data_dir, "upload_records")
    prepared_df = run_upload_preparation(
        records_df, scratch_path(spark, "upload-preparation"), config
    ).prepared
    return prepared_df.select(
        *uploads.RECORD_KEY,
        "ingest_seq",
        "response_id",
        "needs_review",
        "model_text",
        "split",
    )


def merge_new_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both deliveries into the prepared table, keeping the first row received for each id."""
    output_path = scratch_path(spark, "merged")
    for delivery in DELIVERIES:
        merged_df = merge_delivery(
            read_table(spark, data_dir, delivery), delivery, output_path
        )
    source_columns = [
        "ingest_seq",
        "response_id",
        "prompt_id",
        "human_score",
        "flag_proctor",
    ]
    return merged_df.select(
        "delivery", *source_columns, "response_text_norm", "needs_review"
    )


def screen_new_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the next delivery's rows before merging as new or as duplicates of a stored or earlier row."""
    output_path = scratch_path(spark, "merged")
    merge_delivery(read_table(spark, data_dir, "responses"), "responses", output_path)
    return screen_delivery(read_table(spark, data_dir, "new_responses"), output_path)


def upsert_published_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the prediction log in two ordered batches and return the latest score per model and response."""
    predictions_df = read_table(spark, data_dir, "predictions")
    output_path = scratch_path(spark, "published")
    is_first_batch = (
        F.col("prediction_id")
        <= predictions_df.agg(F.percentile_approx("prediction_id", 0.5, 100)).first()[0]
    )
    publish_scores(predictions_df.filter(is_first_batch), "earlier", output_path)
    return publish_scores(
        predictions_df.filter(~is_first_batch), "later", output_path, compact=True
    )


def add_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record row-level lineage for both deliveries: source file, run, text hashes and deduplication status."""
    deliveries = {name: read_table(spark, data_dir, name) for name in DELIVERIES}
    return record_lineage(deliveries, scratch_path(spark, "lineage"))
