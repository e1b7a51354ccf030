"""Tokenization, truncation, padding, chunking and pooling queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rubric_spark.config import ChunkConfig, TokenizerConfig
from rubric_spark.operators import chunking, tokenization
from rubric_spark.operators.dedupe import deduplicate_with_counts
from rubric_spark.operators.model_input import add_model_text
from rubric_spark.operators.tokenization import IDS, MASK
from rubric_spark.queries.inputs import load_all_responses
from rubric_spark.sources.readers import read_table

MAX_LENGTH = TokenizerConfig.max_length
# Pad token id of the vocabulary used to encode ``token_sequences``.
SEQUENCE_PAD_ID = 1

_CHUNK_COLUMNS = [
    "sequence_id",
    "chunk_index",
    "start_offset",
    "input_ids",
    "attention_mask",
]


def tokenize_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each model input into 256 token ids, with an attention mask and the untruncated token count."""
    tokenized_df = tokenization.tokenize(
        add_model_text(load_all_responses(spark, data_dir))
    )
    return tokenized_df.select("ingest_seq", "token_count", IDS, MASK)


def truncation_loss_by_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report truncation loss and padding overhead per prompt at 256 tokens, and the chunks needed to avoid the loss."""
    tokenized_df = tokenization.tokenize_untruncated(
        add_model_text(load_all_responses(spark, data_dir))
    )
    return tokenization.compute_truncation_loss(
        deduplicate_with_counts(tokenized_df), ["prompt_id"], MAX_LENGTH
    )


def truncate_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip padding and truncate sequences to 256 tokens, preserving the end-of-sequence token."""
    truncated_df = tokenization.truncate_sequences(
        read_table(spark, data_dir, "token_sequences"), MAX_LENGTH
    )
    return truncated_df.select("sequence_id", IDS, MASK, "tokens_dropped")


def pad_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad sequences to 256 tokens, leaving longer ones unchanged."""
    padded_df = tokenization.pad_sequences(
        read_table(spark, data_dir, "token_sequences"), MAX_LENGTH, SEQUENCE_PAD_ID
    )
    return padded_df.select("sequence_id", IDS, MASK, "pad_added")


def pad_longest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate sequences to 256 tokens, then pad them to the longest sequence in the table."""
    truncated_df = tokenization.truncate_sequences(
        read_table(spark, data_dir, "token_sequences"), MAX_LENGTH
    )
    padded_df = tokenization.pad_sequences(
        truncated_df,
        tokenization.get_max_sequence_length(truncated_df),
        SEQUENCE_PAD_ID,
    )
    return padded_df.select("sequence_id", IDS, MASK, "pad_added")


def chunk_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode sequences into one row per chunk of up to 256 tokens, with 50% overlap."""
    chunk_config = ChunkConfig(stride=128, pad_to_chunk=False)
    return chunking.explode_chunks(
        read_table(spark, data_dir, "token_sequences"), chunk_config
    ).select(_CHUNK_COLUMNS)


def pad_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode sequences into overlapping chunks, padding the last to 256 tokens so that any chunks can be batched."""
    chunk_config = ChunkConfig(stride=128, pad_token_id=SEQUENCE_PAD_ID)
    return chunking.explode_chunks(
        read_table(spark, data_dir, "token_sequences"), chunk_config
    ).select(_CHUNK_COLUMNS)


def add_token_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sequence's non-overlapping, padded 256-token chunks as nested arrays."""
    sequences_df = read_table(spark, data_dir, "token_sequences")
    chunked_df = chunking.add_chunks(
        sequences_df, ChunkConfig(pad_token_id=SEQUENCE_PAD_ID)
    )
    return chunked_df.select(
        "sequence_id", f"{IDS}_chunks", f"{MASK}_chunks", "num_chunks"
    )


def pool_chunk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and max chunk score for each response in the ``responses`` table."""
    responses_df = read_table(spark, data_dir, "responses")
    return chunking.pool_scores_for_responses(
        responses_df, read_table(spark, data_dir, "chunk_scores")
    )


def pool_chunk_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's mean-pooled and max-pooled chunk logits, with the predicted score for each."""
    return chunking.pool_logits(read_table(spark, data_dir, "chunk_scores")).drop(
        "first_logits", "y_pred_first"
    )
