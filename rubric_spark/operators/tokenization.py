"""Tokenize model inputs, and truncate or pad the sequences to the length a model expects."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.config import TokenizerConfig
from rubric_spark.functions import tokens
from rubric_spark.functions.encoding import encode
from rubric_spark.operators.columns import named, require_columns

IDS = "tok_input_ids"
MASK = "tok_attention_mask"
# Typical for prose. Only used to prefilter texts that may reach the length limit; it does not affect results.
_BYTES_PER_TOKEN = 4


def tokenize(
    rows: DataFrame,
    config: TokenizerConfig = TokenizerConfig(),
    text_col: str = "model_text",
    prefix: str = "tok_",
) -> DataFrame:
    """Add ``<prefix>input_ids``, ``<prefix>attention_mask`` and ``token_count``, the length before truncation.

    Only the vocabulary lookup runs in Python. Special tokens, truncation and padding use array expressions, so a row's
    result never depends on its batch. With ``longest`` padding, the length check short-circuits on the first long text
    that reaches the limit. If there is none, the unpadded rows are materialized and measured to avoid encoding twice.
    """
    require_columns(rows, text_col)
    ids_col = f"{prefix}input_ids"
    mask_col = f"{prefix}attention_mask"
    ids = F.col(ids_col)
    content_ids = (
        F.slice(ids, 1, config.max_length - config.marker_count)
        if config.truncation
        else ids
    )
    with_special_tokens = rows.withColumn(
        ids_col, encode(named(text_col), config.vocabulary)
    ).withColumns(
        {
            "token_count": (F.size(ids) + config.marker_count).cast("long"),
            ids_col: tokens.add_special_tokens(content_ids, config),
        }
    )
    encoded = with_special_tokens.withColumn(
        mask_col, F.array_repeat(F.lit(1), F.size(ids))
    )
    pad_length = config.max_length
    if config.padding == "longest" and not _any_long_text_reaches_limit(
        rows, config, text_col
    ):
        encoded = runtime.materialize(encoded, "encoded")
        max_token_count = encoded.agg(F.max("token_count")).first()[0] or 0
        pad_length = (
            min(max_token_count, pad_length) if config.truncation else max_token_count
        )
    if config.padding != "none":
        encoded = pad_sequences(
            encoded, pad_length, config.pad_id, ids_col, mask_col
        ).drop("pad_added")
    if config.token_type_ids:
        encoded = encoded.withColumn(
            f"{prefix}token_type_ids", F.array_repeat(F.lit(0), F.size(ids))
        )
    return encoded


def _any_long_text_reaches_limit(
    rows: DataFrame, config: TokenizerConfig, text_col: str
) -> bool:
    """Return whether truncation is enabled and any long text reaches ``max_length``. Stops at the first match."""
    if not config.truncation:
        return False
    text = named(text_col).cast("string")
    long_texts = rows.filter(
        F.octet_length(text) >= _BYTES_PER_TOKEN * config.max_length
    )
    max_content_tokens = config.max_length - config.marker_count
    return not long_texts.filter(
        F.size(encode(text, config.vocabulary)) >= max_content_tokens
    ).isEmpty()


def tokenize_untruncated(
    rows: DataFrame, config: TokenizerConfig = TokenizerConfig()
) -> DataFrame:
    """Encode ``model_text`` with special tokens but no truncation or padding, as required for chunking."""
    return tokenize(rows, replace(config, truncation=False, padding="none"))


def tokenize_to_columns(
    rows: DataFrame, config: TokenizerConfig, text_col: str, ids_col: str, mask_col: str
) -> DataFrame:
    """Add only ``ids_col`` (untruncated token ids, including special tokens) and ``mask_col`` (the attention mask)."""
    encoded = rows.withColumn(
        ids_col,
        tokens.add_special_tokens(encode(named(text_col), config.vocabulary), config),
    )
    return encoded.withColumn(
        mask_col, F.array_repeat(F.lit(1), F.size(named(ids_col)))
    )


def get_max_sequence_length(rows: DataFrame, ids_col: str = IDS) -> int:
    """Return the length of the longest sequence in the table."""
    return rows.agg(F.max(F.size(ids_col))).first()[0] or 0


def truncate_sequences(
    rows: DataFrame, max_length: int, ids_col: str = IDS, mask_col: str = MASK
) -> DataFrame:
    """Strip right padding and truncate to ``max_length`` tokens, keeping the final token. Adds ``tokens_dropped``."""
    require_columns(rows, ids_col, mask_col)
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    first_pad_position = F.array_position(mask_col, 0).cast("int")
    unpadded_length = F.col("_real_tokens")
    return (
        rows.withColumn(
            "_real_tokens",
            F.when(first_pad_position > 0, first_pad_position - 1).otherwise(
                F.size(mask_col)
            ),
        )
        .withColumns(
            {
                ids_col: tokens.truncate(F.col(ids_col), unpadded_length, max_length),
                mask_col: F.array_repeat(
                    F.lit(1), F.least(unpadded_length, F.lit(max_length))
                ),
                "tokens_dropped": F.greatest(
                    unpadded_length - max_length, F.lit(0)
                ).cast("long"),
            }
        )
        .drop("_real_tokens")
    )


def pad_sequences(
    rows: DataFrame, length: int, pad_id: int, ids_col: str = IDS, mask_col: str = MASK
) -> DataFrame:
    """Right-pad the ids and mask to ``length``, leaving longer sequences unchanged. Adds ``pad_added``."""
    require_columns(rows, ids_col, mask_col)
    return rows.withColumns(
        {
            ids_col: tokens.pad(F.col(ids_col), length, pad_id),
            mask_col: tokens.pad(F.col(mask_col), length, 0),
            "pad_added": F.greatest(length - F.size(ids_col), F.lit(0)).cast("long"),
        }
    )


def compute_truncation_loss(
    tokenized_df: DataFrame, by: Sequence[str], max_length: int
) -> DataFrame:
    """Per group, count the tokens truncated and padded at ``max_length``, and the chunks needed to avoid truncation."""
    token_count = F.col("token_count")
    return tokenized_df.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.count_if(token_count > max_length).alias("n_truncated"),
        F.sum(token_count).alias("tokens_total"),
        F.max(token_count).alias("tokens_max"),
        F.sum(F.greatest(token_count - max_length, F.lit(0))).alias("tokens_lost"),
        F.sum(F.greatest(max_length - token_count, F.lit(0))).alias("tokens_padding"),
        F.sum(F.ceil(token_count / max_length)).alias("chunks_needed"),
    )
