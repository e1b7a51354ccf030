"""Column expressions that convert raw model outputs (logits and chunk scores) into predictions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from rubric_spark.config import NUM_LABELS, require_choice

POOLING_METHODS = ("mean", "max")


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def is_valid_label(score: Column, num_labels: int = NUM_LABELS) -> Column:
    """Check that a score is non-null and within the rubric's label range."""
    return score.isNotNull() & score.between(0, num_labels - 1)


def has_valid_logits(logits: Column, num_labels: int = NUM_LABELS) -> Column:
    """Check that there is exactly one finite logit per label."""
    is_valid = logits.isNotNull() & (F.size(logits) == num_labels)
    for label in range(num_labels):
        is_valid &= is_finite(F.get(logits, label))
    return is_valid


def argmax(values: Column) -> Column:
    """Return the zero-based index of the first maximum, or null if the array is empty or contains a null.

    NaN is treated as the largest value.
    """
    has_no_nulls = ~F.exists(values, lambda value: value.isNull())
    return F.when(has_no_nulls, F.array_position(values, F.array_max(values)) - 1).cast(
        "int"
    )


def top_probability(logits: Column) -> Column:
    """Return the highest softmax probability, or null if the logits are missing, empty or not all finite."""
    max_logit = F.array_max(logits)
    exp_sum = F.aggregate(
        logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
    )
    return F.when(F.forall(logits, is_finite), F.try_divide(F.lit(1.0), exp_sum))


def softmax(logits: Column, num_labels: int = NUM_LABELS) -> Column:
    """Return the probability of each label. Subtracts the maximum logit for numerical stability."""
    exp_logits = [
        F.exp(logits[label] - F.array_max(logits)) for label in range(num_labels)
    ]
    return F.array(*(exp_logit / sum(exp_logits) for exp_logit in exp_logits))


def pool(scores: Column, method: str = "mean") -> Column:
    """Return the mean or maximum of an array of chunk scores, ignoring nulls. Returns null if no scores remain."""
    require_choice("pooling method", method, POOLING_METHODS)
    non_null = F.array_compact(scores.cast("array<double>"))
    if method == "max":
        return F.array_max(non_null)
    return F.try_divide(
        F.aggregate(non_null, F.lit(0.0), lambda acc, score: acc + score),
        F.size(non_null),
    )
