"""Preprocessing of raw responses into model input text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubric_spark.config import PromptConfig
from rubric_spark.functions.prompts import model_text
from rubric_spark.functions.text import normalize, text_or_empty
from rubric_spark.operators.columns import column_or_null, named, require_columns


def add_normalized_text(df: DataFrame, text_col: str = "response_text") -> DataFrame:
    """Add ``<text_col>_raw``, the original text, and ``<text_col>_norm``, lightly normalized and never null."""
    require_columns(df, text_col)
    text = named(text_col)
    return df.withColumns(
        {f"{text_col}_raw": text.cast("string"), f"{text_col}_norm": normalize(text)}
    )


def is_text_changed(text_col: str = "response_text") -> Column:
    """Return whether :func:`add_normalized_text` changed a row's text. Null text counts as unchanged."""
    return text_or_empty(F.col(f"{text_col}_raw")) != F.col(f"{text_col}_norm")


def add_prompt_context(
    df: DataFrame,
    config: PromptConfig = PromptConfig(),
    *,
    response_col: str = "response_text_norm",
    prompt_id_col: str = "prompt_id",
    prompt_text_col: str = "prompt_text",
    out_col: str = "model_text",
) -> DataFrame:
    """Add the model input by prepending each row's prompt to its response. Both prompt columns are optional."""
    require_columns(df, response_col)
    prompt_id = column_or_null(df, prompt_id_col)
    prompt_text = column_or_null(df, prompt_text_col)
    return df.withColumn(
        out_col, model_text(prompt_id, prompt_text, named(response_col), config)
    )


def add_model_text(
    responses: DataFrame, config: PromptConfig = PromptConfig()
) -> DataFrame:
    """Normalize ``response_text`` and prepend its prompt to produce ``model_text``."""
    return add_prompt_context(add_normalized_text(responses), config)
