"""Audit reports and approximate statistics for the main delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubric_spark.operators import quality, reports, sketches
from rubric_spark.operators.dedupe import deduplicate_with_counts
from rubric_spark.operators.evaluation import add_length_bin
from rubric_spark.operators.model_input import add_model_text, add_normalized_text
from rubric_spark.operators.tokenization import tokenize_untruncated
from rubric_spark.queries.inputs import (
    load_all_responses,
    build_chronological_split,
    load_deduplicated_by_id,
    load_deduplicated_flags,
)
from rubric_spark.sources.readers import read_table

ID_COLUMNS = ("response_id", "prompt_id", "student_id")
PERCENTILES = (5, 25, 50, 75, 90, 95, 99)
# Values to test for each quality threshold, as (lower, default, higher).
SWEEP_THRESHOLDS = {
    "min_words": (3, 5, 10),
    "max_chars_outlier": (1000, 1500, 3000),
    "punct_percent": (40, 60, 80),
    "repeated_char_run": (10, 20, 40),
}


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a preparation run: rows read, kept and removed, review rate, and share of texts changed by normalization."""
    return reports.summarize_run(load_all_responses(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, review rate and most frequent prompts and scores per stage and chronological split."""
    prepared_df = load_deduplicated_flags(spark, data_dir).withColumn(
        "split", build_chronological_split(spark, data_dir)
    )
    return reports.summarize_stages(
        read_table(spark, data_dir, "responses"), prepared_df
    )


def top_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent ids and scores, to detect region-wide prompts, shared logins and mass resends."""
    return reports.find_most_frequent_values(
        read_table(spark, data_dir, "responses"), [*ID_COLUMNS, "human_score"]
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five prepared rows of each chronological split."""
    deduped_df = load_deduplicated_by_id(spark, data_dir).withColumn(
        "split", build_chronological_split(spark, data_dir)
    )
    preview_keys_df = reports.get_first_rows_per_split(deduped_df, k=5)
    preview_df = read_table(spark, data_dir, "responses").join(
        F.broadcast(preview_keys_df), "ingest_seq"
    )
    return add_model_text(quality.add_quality_flags(preview_df)).select(
        "split",
        "row_no",
        "ingest_seq",
        "response_id",
        "prompt_id",
        "human_score",
        "needs_review",
        "model_text",
    )


def qc_rates_by_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality flag counts and the review rate per prompt."""
    return quality.compute_flag_rates(
        load_deduplicated_flags(spark, data_dir), ["prompt_id"]
    )


def qc_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the review workload changes with each quality threshold."""
    return quality.sweep_thresholds(
        load_all_responses(spark, data_dir), SWEEP_THRESHOLDS
    )


def length_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's normalized text length and length bin, for slicing results by length."""
    binned_df = add_length_bin(add_normalized_text(load_all_responses(spark, data_dir)))
    return binned_df.select("ingest_seq", "text_length", "len_bin")


def length_bin_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the human score distribution and review counts by length bin."""
    binned_df = add_length_bin(
        add_normalized_text(
            quality.add_quality_flags(load_all_responses(spark, data_dir))
        )
    )
    return reports.profile_lengths(deduplicate_with_counts(binned_df))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length percentiles in characters, words and tokens, for choosing limits and chunk sizes."""
    tokenized_df = tokenize_untruncated(
        add_model_text(quality.add_text_measures(load_all_responses(spark, data_dir)))
    )
    length_cols = {
        "chars": F.col("char_count"),
        "words": F.col("word_count"),
        "tokens": F.col("token_count"),
    }
    return sketches.compute_length_percentiles(tokenized_df, length_cols, PERCENTILES)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of responses, prompts and students."""
    return sketches.estimate_distinct_by_week(
        read_table(spark, data_dir, "responses"), ID_COLUMNS
    )


def approx_top_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which ids account for more than 0.1% of rows and could therefore skew a split."""
    return sketches.estimate_frequent_values(
        read_table(spark, data_dir, "responses"), ID_COLUMNS
    )
