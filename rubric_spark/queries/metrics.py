"""Queries that evaluate external models against human scores and select responses for human review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubric_spark.functions.scores import softmax
from rubric_spark.operators import (
    agreement,
    evaluation,
    review,
    uncertainty,
    weak_slices,
)
from rubric_spark.operators.chunking import pool_logits
from rubric_spark.operators.evaluation import CHECKPOINT_KEY
from rubric_spark.operators.slice_causes import find_root_causes
from rubric_spark.plans.evaluate import run_evaluation, run_slice_search
from rubric_spark.plans.score_sets import run_score_sets
from rubric_spark.queries.inputs import (
    build_chronological_split,
    load_deduplicated_by_id,
    load_deduplicated_flags,
    load_split_responses,
)
from rubric_spark.runtime import scratch_path
from rubric_spark.sources.readers import read_table


def agreement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact accuracy, adjacent accuracy and quadratic, linear and unweighted kappa per model."""
    return agreement.agreement(_predictions(spark, data_dir), ["model_name"]).drop(
        "mean_error"
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix of human versus predicted scores."""
    return agreement.compute_confusion_rates(
        _predictions(spark, data_dir), ["model_name"]
    )


def kappa_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's weighted kappa, to quantify sampling noise."""
    return uncertainty.bootstrap_kappa_intervals(
        _predictions(spark, data_dir), ["model_name"]
    )


def argmax_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the predicted score and confidence from the logits of each checkpoint and response."""
    predictions_df = evaluation.add_decision(read_table(spark, data_dir, "eval_logits"))
    return predictions_df.select(
        *CHECKPOINT_KEY, "response_id", "y_pred", "confidence"
    ).distinct()


def metrics_from_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation agreement metrics per training checkpoint and flag the best checkpoint of each run."""
    return evaluation.evaluate_checkpoints(read_table(spark, data_dir, "eval_logits"))


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a temperature scaling parameter per checkpoint to calibrate its confidence scores."""
    logits_df = read_table(spark, data_dir, "eval_logits").select(
        *CHECKPOINT_KEY, "response_id", "y_true", "logits"
    )
    return uncertainty.fit_temperatures(logits_df.distinct(), CHECKPOINT_KEY)


def conformal_score_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build conformal prediction sets for test responses from pooled logits, calibrated on val for 90% coverage."""
    return run_score_sets(
        _pooled_probabilities(spark, data_dir), scratch_path(spark, "score-sets")
    )


def conformal_sets_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build class-conditional conformal sets, so that the lowest and highest scores also get 90% coverage."""
    return run_score_sets(
        _pooled_probabilities(spark, data_dir),
        scratch_path(spark, "score-sets"),
        by_score=True,
    )


def evaluate_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's agreement on the chronological test split, by prompt and by length bin."""
    responses_df = read_table(spark, data_dir, "responses")
    return run_evaluation(
        responses_df, _predictions(spark, data_dir), scratch_path(spark, "evaluation")
    ).slices


def evaluate_by_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agreement per model and prompt over the prediction log."""
    return agreement.evaluate_by_slice(
        _predictions(spark, data_dir), ["model_name", "prompt_id"]
    )


def evaluate_by_student_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate fairness: each model's agreement and bias by language group, grade and school."""
    students_df = read_table(spark, data_dir, "students")
    attributes = ["language_group", "grade_level", "school_id"]
    return evaluation.evaluate_by_student_attributes(
        _predictions(spark, data_dir), students_df, attributes
    )


def evaluate_by_quality_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate robustness: each model's agreement per quality flag and on unflagged responses."""
    return evaluation.evaluate_by_flag(
        _predictions(spark, data_dir), load_deduplicated_flags(spark, data_dir)
    )


def find_weak_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each large enough slice by prompt, length, quality, grade and language group for underperformance."""
    return _evaluated_slices(spark, data_dir).drop(
        "p_value", *weak_slices.COUNT_COLUMNS
    )


def trace_weak_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tested slices, marking each weak one as a root cause or as explained by a more significant slice."""
    return find_root_causes(
        _evaluated_slices(spark, data_dir), weak_slices.SliceSearch.attributes
    )


def evaluate_pooling_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean, max and first-chunk pooling by agreement with human scores."""
    return evaluation.evaluate_pooling(
        load_deduplicated_by_id(spark, data_dir),
        read_table(spark, data_dir, "chunk_scores"),
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the responses both scored, to check a replacement before rollout."""
    return evaluation.compare_head_to_head(
        load_deduplicated_by_id(spark, data_dir), _predictions(spark, data_dir)
    )


def confidence_review_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the human review rate and the agreement of accepted scores at each confidence threshold."""
    return evaluation.compute_review_tradeoff(_predictions(spark, data_dir))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 highest-priority responses per model for human review."""
    return review.build_review_queue(
        load_deduplicated_flags(spark, data_dir),
        _predictions(spark, data_dir),
        size=500,
    )


def error_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest scoring errors per model and prompt, with the response text."""
    responses_df = read_table(spark, data_dir, "responses")
    return review.find_largest_disagreements(
        _predictions(spark, data_dir), responses_df, ["model_name", "prompt_id"], k=3
    )


def comparable_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each mis-scored test response, find the three most similar labeled train responses to the same prompt."""
    return review.find_comparable_examples(
        load_split_responses(spark, data_dir), _predictions(spark, data_dir), k=3
    )


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def _pooled_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    responses_df = load_deduplicated_by_id(spark, data_dir).withColumn(
        "split", build_chronological_split(spark, data_dir)
    )
    pooled_df = responses_df.join(
        pool_logits(read_table(spark, data_dir, "chunk_scores")), "response_id"
    )
    return pooled_df.withColumn("probabilities", softmax(F.col("mean_logits")))


def _evaluated_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    responses_df, students_df = (
        read_table(spark, data_dir, name) for name in ("responses", "students")
    )
    output_path = scratch_path(spark, "slice-search")
    return run_slice_search(
        responses_df, _predictions(spark, data_dir), students_df, output_path
    ).slices
