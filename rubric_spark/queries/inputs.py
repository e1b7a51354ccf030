"""Input loaders, configs and model helpers shared across queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from rubric_spark.config import (
    ChunkConfig,
    PrepareConfig,
    PromptConfig,
    SplitConfig,
    TokenizerConfig,
)
from rubric_spark.modeling.exported import ExportConfig, ExportedModel
from rubric_spark.modeling.scorer import Scorer
from rubric_spark.operators.dedupe import deduplicate_with_counts, keep_first
from rubric_spark.operators.quality import add_quality_flags
from rubric_spark.operators.splits import build_time_split_column
from rubric_spark.runtime import scratch_path, repartition_if_small
from rubric_spark.sources.readers import read_table, table_path

# Maps response schema columns to their equivalents in the ``documents`` table.
DOCUMENT_COLUMNS = {
    "response_id": "doc_id",
    "prompt_id": "source",
    "response_text": "text",
}

CHUNKED_BY_STUDENT = PrepareConfig(
    prompt=PromptConfig(mode="template"),
    chunks=ChunkConfig(chunk_size=128, stride=128, pad_token_id=TokenizerConfig.pad_id),
    split=SplitConfig(mode="by_group"),
)


def load_all_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all rows of the main delivery, repartitioning small inputs to parallelize text processing."""
    return repartition_if_small(read_table(spark, data_dir, "responses"))


def load_deduplicated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first row received per response id in the main delivery, partitioned for text processing."""
    return repartition_if_small(keep_first(read_table(spark, data_dir, "responses")))


def load_deduplicated_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated responses partitioned by id, for jobs that join on the id or do not need the text."""
    return deduplicate_with_counts(read_table(spark, data_dir, "responses"))


def load_deduplicated_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load text metrics and quality flags per response, computed before deduplication to avoid shuffling text."""
    return deduplicate_with_counts(
        add_quality_flags(load_all_responses(spark, data_dir))
    )


def build_chronological_split(spark: SparkSession, data_dir: str) -> Column:
    """Build a column that assigns each deduplicated response to a split by creation time."""
    return build_time_split_column(
        load_deduplicated_by_id(spark, data_dir), require_train=False
    )


def load_split_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated responses with a chronological ``split`` column."""
    return load_deduplicated_responses(spark, data_dir).withColumn(
        "split", build_chronological_split(spark, data_dir)
    )


def fit_main_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    """Fit a scorer on all labeled, deduplicated responses."""
    return Scorer.fit(load_deduplicated_responses(spark, data_dir))


def save_main_scorer(spark: SparkSession, data_dir: str) -> str:
    """Fit a scorer with :func:`fit_main_scorer`, save it and return its path."""
    path = scratch_path(spark, "model")
    fit_main_scorer(spark, data_dir).save(spark, path)
    return path


def save_transformer_scorer(spark: SparkSession, data_dir: str) -> str:
    """Save the registry's fine-tuned scorer (256-token input limit) as a model and return its path."""
    path = scratch_path(spark, "transformer")
    registry_df = spark.read.parquet(table_path(data_dir, "transformer_models"))
    ExportedModel.adopt_from_registry(
        registry_df, "tuned_scorer", path, ExportConfig(whole_text=False)
    )
    return path
