"""Queries for end-to-end preparation runs and their individual text processing stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rubric_spark.config import (
    ChunkConfig,
    PrepareConfig,
    PromptConfig,
    SplitConfig,
    TokenizerConfig,
)
from rubric_spark.functions.encoding import installed_vocabulary
from rubric_spark.functions.prompts import prompt_context
from rubric_spark.operators import dedupe, quality
from rubric_spark.operators.chunking import ChunkColumns
from rubric_spark.operators.columns import column_or_null
from rubric_spark.operators.model_input import add_model_text, add_normalized_text
from rubric_spark.operators.reports import summarize_split_composition
from rubric_spark.operators.tokenization import IDS, MASK
from rubric_spark.plans.audit import compare_runs, verify_run
from rubric_spark.plans.prepare import (
    run_document_chunking,
    run_preparation,
    run_reencoding,
)
from rubric_spark.queries.inputs import (
    CHUNKED_BY_STUDENT,
    DOCUMENT_COLUMNS,
    load_all_responses,
)
from rubric_spark.runtime import run_concurrently, scratch_path, repartition_if_small
from rubric_spark.sources.readers import union_deliveries, read_table


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default preparation: add quality flags, encode to 256 tokens and keep each prompt in a single split."""
    return _prepare_responses(spark, data_dir, PrepareConfig()).select(
        "ingest_seq",
        "response_id",
        "prompt_id",
        "human_score",
        "needs_review",
        "model_text",
        IDS,
        MASK,
        "split",
    )


def prepare_chunked_by_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preparation with templated prompt text, 128-token chunks and splits grouped by student."""
    chunk_columns = [f"{IDS}_chunks", f"{MASK}_chunks", "num_chunks"]
    return _prepare_responses(spark, data_dir, CHUNKED_BY_STUDENT).select(
        "ingest_seq",
        "response_id",
        "student_id",
        "needs_review",
        "model_text",
        *chunk_columns,
        "split",
    )


def reencode_prepared_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode the chunked run into 256-token chunks with an uncased word vocabulary, keeping the original chunks."""
    tokenizer = TokenizerConfig(
        installed_vocabulary("word_bpe_49k.json"), bos_id=49406, eos_id=49407, pad_id=0
    )
    prepared_df = _prepare_responses(spark, data_dir, CHUNKED_BY_STUDENT)
    chunk_columns = ChunkColumns.prefixed("word_")
    output_path = scratch_path(spark, "reencoding")
    reencoded_df = run_reencoding(
        prepared_df,
        output_path,
        tokenizer,
        ChunkConfig(pad_token_id=tokenizer.pad_id),
        chunk_columns,
    )
    return reencoded_df.select(
        "ingest_seq",
        "student_id",
        "split",
        f"{IDS}_chunks",
        "num_chunks",
        *chunk_columns,
    )


def split_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each prompt's share of its split in the default run, to detect a prompt dominating validation or test."""
    return summarize_split_composition(
        _prepare_responses(spark, data_dir, PrepareConfig())
    )


def reconcile_prepared_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a preparation run's row counts per destination against the counts recorded at read time."""
    output_path = scratch_path(spark, "preparation")
    run_preparation(
        read_table(spark, data_dir, "responses"),
        output_path,
        PrepareConfig(tokenizer=None),
    )
    return verify_run(spark, output_path)


def compare_prepared_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the rows and split assignments of a chronological run against a rerun with the next delivery prepended."""
    config = PrepareConfig(
        prompt=PromptConfig(),
        tokenizer=None,
        split=SplitConfig(mode="time"),
        digests=True,
    )
    responses_df, new_responses_df = (
        read_table(spark, data_dir, name) for name in ("responses", "new_responses")
    )
    old_path, new_path, output_path = (
        scratch_path(spark, label) for label in ("old-run", "new-run", "comparison")
    )
    run_concurrently(
        spark,
        lambda args: run_preparation(*args, config),
        [
            (responses_df, old_path),
            (union_deliveries(new_responses_df, responses_df), new_path),
        ],
    )
    return compare_runs(spark, old_path, new_path, output_path).changes


def prepare_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare data for longitudinal analysis: prompt id prefix, padding to the longest row and chronological split."""
    config = PrepareConfig(
        prompt=PromptConfig(mode="id_prefix"),
        tokenizer=TokenizerConfig(padding="longest"),
        split=SplitConfig(mode="time"),
    )
    return _prepare_responses(spark, data_dir, config).select(
        "ingest_seq",
        "response_id",
        "created_ts",
        "needs_review",
        "model_text",
        IDS,
        MASK,
        "split",
    )


def prepare_long_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map long documents to the response schema, encode them without truncation and write 256-token chunks."""
    documents_df = repartition_if_small(read_table(spark, data_dir, "documents"))
    return run_document_chunking(
        documents_df, scratch_path(spark, "document-chunks"), DOCUMENT_COLUMNS
    )


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row received for each response id."""
    return dedupe.keep_first(read_table(spark, data_dir, "responses"))


def dedupe_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows dropped by deduplication, for auditing."""
    return dedupe.later_duplicates(read_table(spark, data_dir, "responses"))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each duplicated id, whether the dropped rows match or conflict with the retained row."""
    return dedupe.find_conflicts(read_table(spark, data_dir, "responses"))


def text_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the character count, word count and punctuation ratio of each raw response."""
    metrics_df = quality.add_text_measures(load_all_responses(spark, data_dir))
    return metrics_df.select("ingest_seq", "char_count", "word_count", "punct_ratio")


def qc_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven quality flags for each row, with ``needs_review`` true if any is set."""
    flagged_df = quality.add_quality_flags(load_all_responses(spark, data_dir))
    return flagged_df.select("ingest_seq", *quality.QUALITY_FLAGS, "needs_review")


def qc_with_caller_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List review reasons for each row of the next delivery, including upstream flags and missing timestamps."""
    delivery_df = repartition_if_small(read_table(spark, data_dir, "new_responses"))
    flagged_df = quality.add_quality_flags(quality.add_timestamp_flag(delivery_df))
    reasons = quality.build_review_reasons(quality.get_flag_columns(flagged_df))
    return flagged_df.select(
        "ingest_seq", "response_id", reasons.alias("reasons"), "needs_review"
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized text of each response."""
    normalized_df = add_normalized_text(load_all_responses(spark, data_dir))
    return normalized_df.select("ingest_seq", "response_text_raw", "response_text_norm")


def prompt_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model inputs by concatenating the prompt text, a separator and the normalized response."""
    df = add_model_text(load_all_responses(spark, data_dir))
    context = prompt_context(
        column_or_null(df, "prompt_id"), column_or_null(df, "prompt_text")
    )
    return df.select("ingest_seq", context.alias("prompt_context"), "model_text")


def prompt_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model inputs with the prompt and the normalized response on two labeled lines."""
    df = add_model_text(
        load_all_responses(spark, data_dir), PromptConfig(mode="template")
    )
    return df.select("ingest_seq", "model_text")


def prompt_id_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model inputs by prefixing the normalized response with the prompt id."""
    df = add_model_text(
        load_all_responses(spark, data_dir), PromptConfig(mode="id_prefix")
    )
    return df.select("ingest_seq", "model_text")


def _prepare_responses(
    spark: SparkSession, data_dir: str, config: PrepareConfig
) -> DataFrame:
    responses_df = read_table(spark, data_dir, "responses")
    return run_preparation(
        responses_df, scratch_path(spark, "preparation"), config
    ).prepared
