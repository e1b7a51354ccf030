"""Evaluation jobs: measure each model's agreement with human scores on the test split, and find weak slices."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.config import SplitConfig
from rubric_spark.operators.agreement import SLICE_METRICS
from rubric_spark.operators.columns import named, require_columns
from rubric_spark.operators.dedupe import deduplicate_with_counts
from rubric_spark.operators.evaluation import (
    add_length_bin,
    get_latest_predictions,
    enrich_score_pairs,
    evaluate_slices,
)
from rubric_spark.operators.model_input import add_normalized_text
from rubric_spark.operators.quality import add_quality_flags
from rubric_spark.operators.splits import filter_splits
from rubric_spark.operators.weak_slices import SliceSearch, find_weak_slices
from rubric_spark.plans.prepare import deduplicate_and_split
from rubric_spark.sources.store import Table, write_report


@dataclass(frozen=True)
class EvaluationResult:
    """The stored metrics per model and slice, and the run report."""

    slices: DataFrame
    report: dict[str, Any]


def run_evaluation(
    responses: DataFrame,
    predictions: DataFrame,
    output: str,
    split: SplitConfig = SplitConfig(mode="time"),
) -> EvaluationResult:
    """Write agreement by prompt and by length bin to ``slices`` under ``output``, and a ``report`` of excluded rows."""
    spark = responses.sparkSession
    test_df = filter_splits(deduplicate_and_split(responses, split), "test")
    require_columns(test_df, "human_score")
    binned_df = add_length_bin(add_normalized_text(test_df)).select(
        "ingest_seq", "response_id", "prompt_id", "len_bin", "human_score"
    )
    scores_df = get_latest_predictions(predictions).select(
        "response_id", "model_name", "y_pred"
    )
    with runtime.cached(binned_df.join(scores_df, "response_id", "left")) as pairs_df:
        metrics_df = evaluate_slices(
            pairs_df, ["model_name"], ["prompt_id", "len_bin"], "human_score"
        )
        slices_df = Table(spark, f"{output}/slices", ["slice_name"]).replace(
            metrics_df.select("model_name", "slice_name", "slice_value", *SLICE_METRICS)
        )
        report = {
            "run_id": runtime.new_run_id(),
            "settings": asdict(split),
            **_count_excluded_rows(pairs_df),
        }
    write_report(spark, output, report)
    return EvaluationResult(slices_df, report)


def run_slice_search(
    responses: DataFrame,
    predictions: DataFrame,
    students: DataFrame,
    output: str,
    config: SliceSearch = SliceSearch(),
) -> EvaluationResult:
    """Search the full scoring log for weak slices, and write all tested ``slices`` and a ``report`` of their counts.

    An attribute can be any column of ``responses`` or ``students``, a quality flag or metric, or ``len_bin``.
    """
    spark = responses.sparkSession
    require_columns(responses, "student_id")
    enriched_df = add_length_bin(
        add_normalized_text(add_quality_flags(runtime.repartition_if_small(responses)))
    )
    response_cols = [
        name
        for name in enriched_df.columns
        if name in ("response_id", "student_id", *config.attributes)
    ]
    attributes_df = runtime.materialize(
        deduplicate_with_counts(enriched_df).select(*map(named, response_cols)),
        "attributes",
    )
    tests_df = find_weak_slices(
        enrich_score_pairs(predictions, attributes_df, students),
        config,
        weight="n",
        with_counts=True,
    )
    slices_df = Table(spark, f"{output}/slices").replace(tests_df)
    counts = (
        slices_df.groupBy("model_name")
        .agg(F.count("*"), F.count_if("is_weak"))
        .collect()
    )
    counts_by_model = {
        name: {"tested": num_tested, "weak": num_weak}
        for name, num_tested, num_weak in counts
    }
    report = {
        "run_id": runtime.new_run_id(),
        "settings": asdict(config),
        "models": counts_by_model,
    }
    write_report(spark, output, report)
    return EvaluationResult(slices_df, report)


def _count_excluded_rows(pairs_df: DataFrame) -> dict[str, int]:
    missing_human_score = F.col("human_score").isNull()
    missing_prediction = F.col("predictions") == 0
    per_response_df = pairs_df.groupBy("ingest_seq", "human_score").agg(
        F.count("y_pred").alias("predictions")
    )
    counts_df = per_response_df.agg(
        F.count("*").alias("test_rows"),
        F.count_if(missing_human_score).alias("without_human_score"),
        F.count_if(missing_prediction).alias("without_prediction"),
        F.count_if(missing_human_score | missing_prediction).alias("left_out"),
    )
    return counts_df.first().asDict()
