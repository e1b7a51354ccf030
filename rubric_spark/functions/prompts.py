"""Concatenate a prompt and a response into a single model input string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rubric_spark.config import PromptConfig
from rubric_spark.functions.text import text_or_empty


def prompt_tag(prompt_id: Column, default_id: str) -> Column:
    """Return ``[PROMPT_ID=<id>]``, a placeholder for the prompt text."""
    return F.concat(
        F.lit("[PROMPT_ID="),
        F.coalesce(prompt_id.cast("string"), F.lit(default_id)),
        F.lit("]"),
    )


def prompt_context(prompt_id: Column, prompt_text: Column) -> Column:
    """Return the prompt text unchanged, even if empty, or the prompt tag if the text is null."""
    return F.coalesce(prompt_text.cast("string"), prompt_tag(prompt_id, "UNKNOWN"))


def model_text(
    prompt_id: Column, prompt_text: Column, response: Column, config: PromptConfig
) -> Column:
    """Return the response prefixed with its prompt, formatted according to ``config.mode``. Never null."""
    context = prompt_context(
        prompt_id, prompt_text if config.include_prompt_text else F.lit(None)
    )
    prefix_by_mode = {
        "concat": [context, F.lit(config.sep)],
        "template": [
            F.lit(config.prompt_prefix),
            context,
            F.lit("\n" + config.response_prefix),
        ],
        "id_prefix": [prompt_tag(prompt_id, "None"), F.lit(" ")],
    }
    return F.concat(*prefix_by_mode[config.mode], text_or_empty(response))
