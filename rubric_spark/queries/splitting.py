"""Train/val/test split strategies for the main delivery, and a data leakage audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubric_spark.config import SplitConfig
from rubric_spark.operators import splits
from rubric_spark.plans.deliveries import extend_split_table
from rubric_spark.queries.inputs import (
    build_chronological_split,
    load_deduplicated_by_id,
)
from rubric_spark.runtime import scratch_path
from rubric_spark.sources.readers import read_table


def split_by_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to a split so that no prompt spans multiple splits."""
    split_df = splits.add_split(
        read_table(spark, data_dir, "responses"), SplitConfig(mode="by_prompt")
    )
    return split_df.select("ingest_seq", "prompt_id", "split")


def split_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to a split so that no student spans multiple splits."""
    split_df = splits.add_split(
        read_table(spark, data_dir, "responses"), SplitConfig(mode="by_group")
    )
    return split_df.select("ingest_seq", "student_id", "split")


def split_balanced_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split by prompt, filling val and test with up to 15% of the rows each."""
    split_df = splits.add_split(
        read_table(spark, data_dir, "responses"),
        SplitConfig(mode="by_prompt", balance="rows"),
    )
    return split_df.select("ingest_seq", "prompt_id", "split")


def split_students_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split by student, balancing by row count so that a high-volume shared login cannot inflate val or test."""
    split_df = splits.add_split(
        read_table(spark, data_dir, "responses"),
        SplitConfig(mode="by_group", balance="rows"),
    )
    return split_df.select("ingest_seq", "student_id", "split")


def split_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows chronologically by ``created_ts``, with exact split sizes."""
    split_df = splits.add_split(
        read_table(spark, data_dir, "responses"), SplitConfig(mode="time")
    )
    return split_df.select("ingest_seq", "created_ts", "split")


def approx_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows at two approximate cutoff timestamps, keeping rows with equal timestamps in the same split."""
    split_df = splits.split_at_estimated_times(read_table(spark, data_dir, "responses"))
    return split_df.select("ingest_seq", "created_ts", "train_end", "val_end", "split")


def split_by_linked_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's connected component and split, so that no prompt or student spans multiple splits."""
    split_df = splits.split_by_linked_groups(read_table(spark, data_dir, "responses"))
    return split_df.select("ingest_seq", "group_id", "group_rows", "split")


def extend_split_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's split in the stored assignment table, before and after adding the next delivery."""
    output_path = scratch_path(spark, "assignment")
    before_df = extend_split_table(
        read_table(spark, data_dir, "responses"), "responses", output_path
    )
    after_df = extend_split_table(
        read_table(spark, data_dir, "new_responses"), "new_responses", output_path
    )
    joined_df = after_df.join(
        before_df.select("student_id", F.col("split").alias("first_split")),
        "student_id",
        "left",
    )
    return joined_df.select(
        "student_id",
        F.col("first_split").isNull().alias("is_new"),
        "first_split",
        "split",
    )


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prompts and students in val and test that also appear in train under the chronological split."""
    split_df = load_deduplicated_by_id(spark, data_dir).withColumn(
        "split", build_chronological_split(spark, data_dir)
    )
    return splits.audit_leakage(split_df, ["prompt_id", "student_id"])
