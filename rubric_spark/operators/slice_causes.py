"""Root cause analysis for weak slices: separate the few root causes from the many redundant slices they explain.

If a model fails on one prompt in one grade, then that prompt, that grade and every subslice of their intersection also
look weak. Each weak slice is therefore retested against every more significant slice that is its superset or subset:

- A subset of a more significant slice must have a higher error rate than the rest of that slice.
- A superset of a more significant slice must, with that slice excluded, still have a higher error rate than the
  prediction-label pairs outside it.

A slice is redundant if any of these tests falls below the search's own threshold, the minimum ``z`` of a weak slice.
Only a more significant slice can explain another, so every chain of explanations ends at a root cause. A root cause is
a starting point for investigation: the tests show where errors are concentrated, not why.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.functions.statistics import two_proportion_z
from rubric_spark.operators.columns import named, require_columns
from rubric_spark.operators.joins import broadcast_if_small, salted_join
from rubric_spark.operators.weak_slices import COUNT_COLUMNS

_SLICE_KEY = ["family", "conditions"]
_REPORT_COLUMNS = ["n", "error_rate", "rest_error_rate", "z", "is_weak"]


def find_root_causes(
    slices: DataFrame, attributes: Sequence[str], by: str = "model_name"
) -> DataFrame:
    """Return readable ``conditions``, metrics and ``is_cause`` for each slice from a search run ``with_counts``.

    ``explained_by`` holds the conditions of the most significant slice that explains a weak one. Ties are broken by
    fewest conditions, then by their sort order. It is null for root causes and for slices that are not weak.
    """
    require_columns(
        slices, by, "slice_name", *attributes, *_REPORT_COLUMNS, *COUNT_COLUMNS
    )
    keyed_slices = slices.select(
        F.struct(named(by)).alias("family"),
        _build_conditions(attributes),
        *_REPORT_COLUMNS,
        *COUNT_COLUMNS,
    )
    weak_slices = keyed_slices.filter("is_weak")
    thresholds = runtime.materialize(
        weak_slices.groupBy("family").agg(F.min("z").alias("bar")), "bars"
    )
    failed_retests = (
        _compute_adjusted_z_scores(_find_nested_slice_pairs(weak_slices))
        .join(broadcast_if_small(thresholds), "family")
        .filter(F.col("z") < F.col("bar"))
    )
    most_significant = F.min(
        F.struct(-F.col("other.z"), F.size("other.conditions"), "other.conditions")
    )
    redundant_slices = failed_retests.groupBy(_SLICE_KEY).agg(
        most_significant["conditions"].alias("explained_by")
    )
    is_cause = F.col("is_weak") & F.col("explained_by").isNull()
    return keyed_slices.join(redundant_slices, _SLICE_KEY, "left").select(
        F.col("family")[by].alias(by),
        "conditions",
        *_REPORT_COLUMNS,
        "explained_by",
        is_cause.alias("is_cause"),
    )


def _build_conditions(attributes: Sequence[str]) -> Column:
    def format_condition(name: str) -> Column:
        is_slice_attribute = F.concat(F.lit("+"), "slice_name", F.lit("+")).contains(
            f"+{name}+"
        )
        equality_text = F.concat(F.lit(f"{name} = "), named(name).cast("string"))
        return F.when(
            is_slice_attribute, F.coalesce(equality_text, F.lit(f"{name} is null"))
        )

    return F.array_compact(F.array(*map(format_condition, sorted(attributes)))).alias(
        "conditions"
    )


def _find_nested_slice_pairs(weak_slices: DataFrame) -> DataFrame:
    """Pair each ``narrow`` slice with every ``broad`` slice containing it, by joining on subsets of its conditions."""

    def extend_subsets(acc: Column, condition: Column) -> Column:
        return F.concat(
            acc, F.transform(acc, lambda subset: F.array_append(subset, condition))
        )

    slice_stats = F.struct("conditions", "n", "z", *COUNT_COLUMNS)
    power_set = F.aggregate(
        "conditions", F.array(F.array()).cast("array<array<string>>"), extend_subsets
    )
    subsets = weak_slices.select(
        "family", slice_stats.alias("narrow"), F.explode(power_set).alias("conditions")
    )
    proper_subsets = subsets.filter(
        F.size("conditions").between(1, F.size("narrow.conditions") - 1)
    )
    return salted_join(
        proper_subsets,
        weak_slices.select(*_SLICE_KEY, slice_stats.alias("broad")),
        _SLICE_KEY,
        "narrow",
    )


def _compute_adjusted_z_scores(pairs: DataFrame) -> DataFrame:
    """Return the ``conditions`` of each pair's less significant slice, and its ``z`` controlling for the ``other``."""
    narrow, broad = F.col("narrow"), F.col("broad")
    remainder_counts = broad.errors - narrow.errors, broad.n - narrow.n
    narrow_adjusted_z = two_proportion_z(narrow.errors, narrow.n, *remainder_counts)
    broad_adjusted_z = two_proportion_z(
        *remainder_counts, broad.rest_errors, broad.rest_n
    )

    def build_retest(tested: Column, other: Column, z: Column) -> Column:
        return F.struct(
            tested.conditions.alias("conditions"), other.alias("other"), z.alias("z")
        )

    retest = F.when(
        broad.z >= narrow.z, build_retest(narrow, broad, narrow_adjusted_z)
    ).otherwise(build_retest(broad, narrow, broad_adjusted_z))
    return pairs.select("family", retest.alias("retest")).select("family", "retest.*")
