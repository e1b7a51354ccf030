"""Search all combinations of attribute values for slices where a model's error rate is significantly elevated.

The slices form a lattice, which is traversed one attribute at a time: each slice either leaves the attribute
unconstrained or fixes its value. Slices below the minimum size are pruned immediately, along with all their
refinements (Beyer and Ramakrishnan, "Bottom-up computation of sparse and iceberg cubes", 1999). Only aggregated counts
are shuffled. To correct for multiple testing, the false discovery rate is controlled (Benjamini and Hochberg, 1995).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.functions.statistics import normal_upper_tail, two_proportion_z
from rubric_spark.operators.agreement import filter_complete_pairs
from rubric_spark.operators.columns import named, require_columns
from rubric_spark.operators.joins import broadcast_if_small, salted_join
from rubric_spark.operators.ranking import add_row_numbers

COUNT_COLUMNS = ("errors", "rest_n", "rest_errors")


@dataclass(frozen=True)
class SliceSearch:
    """Columns to slice by, minimum number of pairs inside and outside a slice, and target false discovery rate."""

    attributes: tuple[str, ...] = (
        "grade_level",
        "language_group",
        "len_bin",
        "needs_review",
        "prompt_id",
    )
    min_size: int = 30
    false_discovery_rate: float = 0.05

    def __post_init__(self) -> None:
        if not 0 < len(set(self.attributes)) == len(self.attributes) < 32:
            raise ValueError("Give between 1 and 31 different attributes")
        if self.min_size < 1 or not 0 < self.false_discovery_rate < 1:
            raise ValueError(
                "min_size must be at least 1, and false_discovery_rate between 0 and 1"
            )


def find_weak_slices(
    pairs_df: DataFrame,
    config: SliceSearch = SliceSearch(),
    by: str = "model_name",
    weight: str | None = None,
    with_counts: bool = False,
) -> DataFrame:
    """For each value of ``by``, test every slice with enough ``y_true``/``y_pred`` pairs inside and outside it.

    A slice fixes the attributes listed in ``slice_name``, treating null as a value; its other attributes are null.
    ``z`` and ``p_value`` compare its ``error_rate`` with ``rest_error_rate``, and ``is_weak`` flags significant slices.
    ``weight`` names a column holding the number of pairs each row represents. ``with_counts`` adds the underlying
    ``errors``, ``rest_n`` and ``rest_errors`` counts.
    """
    require_columns(pairs_df, by, "y_true", "y_pred", *config.attributes)
    attributes_by_alias = {
        f"value_{i}": name for i, name in enumerate(sorted(config.attributes))
    }
    row_weight = named(weight) if weight else F.lit(1)
    is_error = (F.col("y_true") != F.col("y_pred")).cast("long")
    cells_df = (
        filter_complete_pairs(pairs_df)
        .groupBy(
            F.struct(named(by)).alias("family"),
            *(named(name).alias(alias) for alias, name in attributes_by_alias.items()),
        )
        .agg(F.sum(row_weight).alias("n"), F.sum(row_weight * is_error).alias("errors"))
    )
    slices_df = _aggregate_frequent_slices(
        runtime.materialize(cells_df, "cells"),
        list(attributes_by_alias),
        config.min_size,
    )

    totals_df = slices_df.filter("fixed = 0").selectExpr(
        "family", "n AS all_n", "errors AS all_errors"
    )
    n, errors = F.col("n"), F.col("errors")
    rest_n = F.col("all_n") - n
    rest_errors = F.col("all_errors") - errors
    tests_df = (
        slices_df.join(broadcast_if_small(totals_df), "family")
        .filter(rest_n >= config.min_size)
        .withColumns(
            {
                "error_rate": errors / n,
                "rest_error_rate": F.try_divide(rest_errors, rest_n),
            }
        )
        .withColumn("z", two_proportion_z(errors, n, rest_errors, rest_n))
        .withColumn("p_value", normal_upper_tail(F.col("z")))
    )
    fixed_names = [
        F.when(F.col("fixed").bitwiseAND(1 << i) > 0, name)
        for i, name in enumerate(attributes_by_alias.values())
    ]
    return flag_significant_tests(
        tests_df, "family", config.false_discovery_rate, "is_weak"
    ).select(
        F.col("family")[by].alias(by),
        F.concat_ws("+", *fixed_names).alias("slice_name"),
        *(F.col(alias).alias(name) for alias, name in attributes_by_alias.items()),
        *("n", "error_rate", "rest_error_rate", "z", "p_value", "is_weak"),
        *(
            count.alias(name)
            for count, name in zip((errors, rest_n, rest_errors), COUNT_COLUMNS)
            if with_counts
        ),
    )


def flag_significant_tests(
    tests_df: DataFrame, family_col: str, fdr: float, out_col: str
) -> DataFrame:
    """Flag the significant tests in each family using the Benjamini-Hochberg procedure.

    Of a family's ``m`` tests ordered by ``p_value``, all up to the largest rank ``k`` with ``p_value <= fdr*k/m`` are
    flagged. Ranks come from a range-partitioned sort of the candidate tests, so a family can be arbitrarily large.
    """
    tests_df = runtime.materialize(tests_df, "tests")
    candidates_df = tests_df.filter(F.col("p_value") <= fdr).select(
        family_col, "p_value", F.xxhash64("*").alias("tie")
    )
    numbered_df = add_row_numbers(candidates_df, candidates_df.columns, "number")
    family_stats_df = (
        numbered_df.groupBy(family_col)
        .agg(F.min("number").alias("first"))
        .join(tests_df.groupBy(family_col).count(), family_col)
    )
    ranked_df = numbered_df.join(
        broadcast_if_small(runtime.materialize(family_stats_df, "families")), family_col
    )
    passing_df = ranked_df.filter(
        F.col("p_value")
        <= fdr * (F.col("number") - F.col("first") + 1) / F.col("count")
    )
    cutoffs_df = runtime.materialize(
        passing_df.groupBy(family_col).agg(F.max("p_value").alias("_cutoff")), "cutoffs"
    )
    is_significant = F.coalesce(F.col("p_value") <= F.col("_cutoff"), F.lit(False))
    return (
        tests_df.join(broadcast_if_small(cutoffs_df), family_col, "left")
        .withColumn(out_col, is_significant)
        .drop("_cutoff")
    )


def _aggregate_frequent_slices(
    cells_df: DataFrame, value_cols: Sequence[str], min_size: int
) -> DataFrame:
    """Aggregate counts for every slice of at least ``min_size``. ``fixed`` is a bitmask of the attributes it fixes.

    Each intermediate row holds one slice's counts for one combination of the remaining attributes. High-cardinality
    attributes are processed first because they prune the most and leave the fewest combinations.
    """
    cardinalities = cells_df.agg(*map(F.approx_count_distinct, value_cols)).first()
    slices_df = cells_df.withColumn("fixed", F.lit(0))
    slice_key_cols = ["family", "fixed"]
    for i in sorted(range(len(value_cols)), key=lambda i: -cardinalities[i]):
        slice_key_cols.append(value_cols[i])
        refined_df = slices_df.withColumn("fixed", F.col("fixed") + (1 << i))
        refined_df = refined_df.withColumns(
            {"slice": F.struct(*slice_key_cols), "cell": F.xxhash64(*value_cols)}
        )
        frequent_keys_df = (
            refined_df.groupBy("slice")
            .agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= min_size)
            .select("slice")
        )
        frequent_df = salted_join(
            refined_df, frequent_keys_df, ["slice"], "cell", "left_semi"
        ).drop("slice", "cell")
        rolled_up_df = slices_df.groupBy(
            "family", "fixed", *(name for name in value_cols if name != value_cols[i])
        ).agg(F.sum("n").alias("n"), F.sum("errors").alias("errors"))
        slices_df = runtime.materialize(
            frequent_df.unionByName(rolled_up_df, allowMissingColumns=True), "slices"
        )
    return slices_df
