"""Prepare, score and evaluate free-text responses against a rubric, on Apache Spark.

The top-level API covers the typical workflow from raw responses to metrics. See the README for the other modules.
"""

import sys

from pyspark import cloudpickle

from rubric_spark.config import (
    ChunkConfig,
    PrepareConfig,
    PromptConfig,
    QualityConfig,
    SplitConfig,
    TokenizerConfig,
)
from rubric_spark.operators.agreement import agreement, evaluate_by_slice
from rubric_spark.operators.chunking import add_chunks, explode_chunks, pool_scores
from rubric_spark.operators.columns import MissingColumnsError, missing_columns
from rubric_spark.operators.dedupe import keep_first, later_duplicates
from rubric_spark.operators.evaluation import add_decision, add_length_bin
from rubric_spark.operators.model_input import add_normalized_text, add_prompt_context
from rubric_spark.operators.quality import add_quality_flags
from rubric_spark.operators.splits import add_split, split_frames
from rubric_spark.operators.tokenization import tokenize
from rubric_spark.plans.prepare import prepare, run_preparation
from rubric_spark.sources.readers import read_responses
from rubric_spark.sources.store import Table

# Pickle the functions that run in Python workers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "ChunkConfig",
    "MissingColumnsError",
    "PrepareConfig",
    "PromptConfig",
    "QualityConfig",
    "SplitConfig",
    "Table",
    "TokenizerConfig",
    "add_chunks",
    "add_decision",
    "add_length_bin",
    "add_normalized_text",
    "add_prompt_context",
    "add_quality_flags",
    "add_split",
    "agreement",
    "evaluate_by_slice",
    "explode_chunks",
    "keep_first",
    "later_duplicates",
    "missing_columns",
    "pool_scores",
    "prepare",
    "read_responses",
    "run_preparation",
    "split_frames",
    "tokenize",
]
