"""Quality filter combining two fixed limits with a decision list learned from labels, using only the DataFrame API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubric_spark.llm.decision_list import (
    CoveringConfig,
    DecisionList,
    learn_decision_list,
)
from rubric_spark.llm.text_statistics import RATIO_COLUMNS
from rubric_spark.operators.columns import named, require_columns

FEATURES = (*RATIO_COLUMNS, "n_words")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def fails_limits(
    min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT
) -> Column:
    """Return a predicate that is true for texts that are too short or too repetitive, regardless of learned rules."""
    return (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )


def learn_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    config: CoveringConfig = CoveringConfig(),
    limits: Column | None = None,
    id_col: str = "doc_id",
    label_col: str = "quality",
) -> DecisionList:
    """Learn rules that reject documents labeled 0 and keep those labeled 1, training on rows that pass ``limits``.

    ``statistics`` comes from :func:`~rubric_spark.llm.text_statistics.add_text_statistics`. Null IDs and other labels
    are ignored, and an ID with both labels is treated as 1. If no documents are labeled 0, no rules are learned.
    """
    require_columns(statistics, id_col, *FEATURES)
    require_columns(labels, id_col, label_col)
    label = named(label_col).try_cast("double")
    labels_by_id = (
        labels.filter(label.isin(0, 1))
        .groupBy(named(id_col).alias("id"))
        .agg(F.max(label).alias("label"))
    )
    features_df = statistics.filter(~_limits_or_default(limits)).select(
        named(id_col).alias("id"), *FEATURES
    )
    return learn_decision_list(
        features_df.join(labels_by_id, "id"), FEATURES, F.col("label") == 0, config
    )


def apply_quality_rules(
    statistics: DataFrame, rules: DecisionList, limits: Column | None = None
) -> DataFrame:
    """Add ``base_failed`` (fails the fixed ``limits``), ``rejected_by`` (the first matching rule) and ``kept``.

    A row is kept if it passes the limits and matches no rule. Null and empty texts fail the default limits. A value
    equal to a threshold does not exceed it. Duplicate rows get identical results, empty input gives empty output, and
    existing columns with the output names are overwritten.
    """
    flagged_df = statistics.withColumns(
        {"base_failed": _limits_or_default(limits), "rejected_by": rules.first_match()}
    )
    return flagged_df.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )


def _limits_or_default(limits: Column | None) -> Column:
    return fails_limits() if limits is None else limits
