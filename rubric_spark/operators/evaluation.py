"""Evaluation of logged predictions and logits by checkpoint, student group, quality flag, confidence and model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rubric_spark.functions.scores import argmax, top_probability
from rubric_spark.functions.text import LENGTH_BIN_EDGES, char_count, length_bin
from rubric_spark.operators.agreement import (
    SLICE_METRICS,
    agreement,
    filter_complete_pairs,
    compute_confusion_counts,
)
from rubric_spark.operators.chunking import LOGIT_POOLING_METHODS, pool_logits
from rubric_spark.operators.columns import (
    cast_to_strings,
    named,
    require_columns,
    unpivot_columns,
)
from rubric_spark.operators.dedupe import keep_latest
from rubric_spark.operators.joins import salted_join
from rubric_spark.operators.quality import QUALITY_FLAGS, build_review_reasons

CHECKPOINT_KEY = ["run_id", "epoch"]
PREDICTION_KEY = ["model_name", "response_id"]
PREDICTION_RECENCY_ORDER = ["scored_ts", "prediction_id"]


def is_publishable() -> Column:
    """Return whether a logged prediction has a non-null response ID and score."""
    return F.col("response_id").isNotNull() & F.col("y_pred").isNotNull()


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest score per model and response. Null timestamps are oldest; ``prediction_id`` breaks ties."""
    scores = predictions.select(
        *PREDICTION_KEY, "prediction_id", "y_pred", "confidence", "scored_ts"
    )
    return keep_latest(
        scores.filter(is_publishable()), PREDICTION_KEY, PREDICTION_RECENCY_ORDER
    )


def add_length_bin(
    df: DataFrame,
    text_col: str = "response_text_norm",
    edges: Sequence[int] = LENGTH_BIN_EDGES,
) -> DataFrame:
    """Add ``text_length`` in code points and its bin, ``len_bin``."""
    require_columns(df, text_col)
    with_length = df.withColumn("text_length", char_count(named(text_col)))
    return with_length.withColumn("len_bin", length_bin(F.col("text_length"), edges))


def add_decision(df: DataFrame, logits_col: str = "logits") -> DataFrame:
    """Add ``y_pred``, the class with the largest logit, and ``confidence``, its softmax probability."""
    require_columns(df, logits_col)
    return df.withColumns(
        {
            "y_pred": argmax(named(logits_col)),
            "confidence": top_probability(named(logits_col)),
        }
    )


def evaluate_checkpoints(eval_logits: DataFrame) -> DataFrame:
    """Compute each checkpoint's agreement on its validation logits. ``is_best`` marks each run's highest kappa."""
    predictions = (
        add_decision(eval_logits)
        .select(*CHECKPOINT_KEY, "response_id", "y_true", "y_pred")
        .distinct()
    )
    # Round kappa so that floating-point noise does not break ties between equally good checkpoints.
    rank_window = Window.partitionBy("run_id").orderBy(
        F.round("weighted_kappa", 9).desc_nulls_last(), "epoch"
    )
    return (
        agreement(predictions, CHECKPOINT_KEY)
        .filter(F.col("n") > 0)
        .select(
            *CHECKPOINT_KEY,
            "n",
            F.col("strict_acc").alias("accuracy"),
            "adjacent_acc",
            "weighted_kappa",
        )
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def evaluate_slices(
    df: DataFrame,
    by: Sequence[str],
    slice_cols: Sequence[str],
    y_true: str = "y_true",
    weight: str | None = None,
) -> DataFrame:
    """Compute agreement for several slice columns in one pass, keyed by ``slice_name`` and ``slice_value``."""
    sliced = filter_complete_pairs(df, y_true).select(
        "*", unpivot_columns("slice_name", "slice_value", cast_to_strings(*slice_cols))
    )
    return agreement(sliced, [*by, "slice_name", "slice_value"], y_true, weight=weight)


def evaluate_by_student_attributes(
    predictions: DataFrame, students: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compute each model's agreement and mean error by student attribute. Unmatched students go in the null slice.

    Score pairs are pre-aggregated per student, so a hot key such as a shared login does not skew the roster join.
    """
    counts = compute_confusion_counts(
        filter_complete_pairs(predictions), ["model_name", "student_id"]
    )
    roster = students.select("student_id", *attributes).distinct()
    metrics = evaluate_slices(
        counts.join(roster, "student_id", "left"),
        ["model_name"],
        attributes,
        weight="n",
    )
    return metrics.select(
        "model_name", "slice_name", "slice_value", *SLICE_METRICS, "mean_error"
    )


def evaluate_by_flag(predictions: DataFrame, flagged: DataFrame) -> DataFrame:
    """Compute each model's agreement per quality flag, reporting unflagged responses under ``none``.

    ``flagged`` must have one row per response ID. Score pairs are pre-aggregated per response before the join.
    """
    counts = compute_confusion_counts(
        filter_complete_pairs(predictions), ["model_name", "response_id"]
    )
    reasons = flagged.select(
        "response_id", build_review_reasons(QUALITY_FLAGS).alias("reasons")
    )
    per_flag = counts.join(reasons, "response_id").withColumn(
        "flag_name", F.explode_outer("reasons")
    )
    group_cols = ["model_name", "flag_name"]
    return agreement(
        per_flag.fillna({"flag_name": "none"}), group_cols, weight="n"
    ).select(*group_cols, *SLICE_METRICS)


def enrich_score_pairs(
    predictions: DataFrame, responses: DataFrame, students: DataFrame
) -> DataFrame:
    """Count score pairs per model and response as ``n``, and join the response and student columns.

    ``responses`` must have one row per ID. Pairs with no matching response are dropped, and student columns are
    null for students missing from the roster.
    """
    counts = compute_confusion_counts(
        filter_complete_pairs(predictions), ["model_name", "response_id"]
    )
    with_roster = salted_join(
        responses, students.distinct(), ["student_id"], "response_id", "left"
    )
    return counts.join(with_roster, "response_id")


def evaluate_pooling(responses: DataFrame, chunk_scores: DataFrame) -> DataFrame:
    """Compute agreement for mean, max and first-chunk pooling, separately for single- and multi-chunk responses.

    ``responses`` must have one row per response ID.
    """
    pred_cols = {method: F.col(f"y_pred_{method}") for method in LOGIT_POOLING_METHODS}
    pairs = (
        responses.select("response_id", "human_score")
        .dropna()
        .join(pool_logits(chunk_scores), "response_id")
        .select(
            "human_score",
            (F.col("n_chunks") > 1).alias("multi_chunk"),
            unpivot_columns("method", "y_pred", pred_cols),
        )
    )
    group_cols = ["method", "multi_chunk"]
    return agreement(pairs, group_cols, "human_score").select(
        *group_cols, *SLICE_METRICS
    )


def compare_head_to_head(responses: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compare each pair of models on the human-scored responses that both scored.

    ``responses`` must have one row per ID. Predictions are collected into one array per response. Responses with
    the same predictions and human score are aggregated, so only the few distinct combinations are exploded into
    model pairs.
    """
    response_preds = (
        get_latest_predictions(predictions)
        .groupBy("response_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("model_name", "y_pred"))).alias(
                "verdicts"
            )
        )
        .filter(F.size("verdicts") > 1)
    )
    human_scores = responses.select("response_id", "human_score").dropna()
    model_pairs = (
        response_preds.join(human_scores, "response_id")
        .groupBy("human_score", "verdicts")
        .count()
        .select("*", F.posexplode("verdicts").alias("position", "a"))
        .withColumn(
            "b",
            F.explode(F.slice("verdicts", F.col("position") + 2, F.size("verdicts"))),
        )
        .withColumns(
            {"model_a": F.col("a.model_name"), "model_b": F.col("b.model_name")}
        )
        .withColumns({"a": F.col("a.y_pred"), "b": F.col("b.y_pred")})
    )
    model_cols = ["model_a", "model_b"]
    pred_a = F.col("a")
    pred_b = F.col("b")
    human_score = F.col("human_score")
    conditions = {
        "n": F.lit(True),
        "n_same": pred_a == pred_b,
        "only_a_right": (pred_a == human_score) & (pred_b != human_score),
        "only_b_right": (pred_b == human_score) & (pred_a != human_score),
    }
    count_exprs = {
        name: F.sum(F.when(condition, F.col("count")).otherwise(0)).over(
            Window.partitionBy(*model_cols)
        )
        for name, condition in conditions.items()
    }
    with_counts = model_pairs.withColumn(
        "tally", F.struct(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    unpivoted = with_counts.select(
        "*", unpivot_columns("side", "y_pred", {"a": pred_a, "b": pred_b})
    )
    return (
        agreement(
            unpivoted, [*model_cols, "tally", "side"], "human_score", weight="count"
        )
        .groupBy(*model_cols, "tally")
        .agg(
            *[
                F.max(F.when(F.col("side") == side, F.col("weighted_kappa"))).alias(
                    f"kappa_{side}"
                )
                for side in "ab"
            ]
        )
        .select(*model_cols, "tally.*", "kappa_a", "kappa_b")
    )


def compute_review_tradeoff(
    predictions: DataFrame, thresholds_pct: Sequence[int] = range(0, 101, 5)
) -> DataFrame:
    """Compute the human review rate and the agreement of accepted predictions, per model and confidence threshold.

    Score pairs are pre-aggregated by the highest threshold they meet, so only the counts are exploded per threshold.
    """
    confidence = F.col("confidence")
    highest_passed = F.when(F.isnan(confidence), None)
    for threshold in sorted(thresholds_pct, reverse=True):
        highest_passed = highest_passed.when(confidence >= threshold / 100, threshold)
    counts = compute_confusion_counts(
        filter_complete_pairs(predictions).withColumn("passed", highest_passed),
        ["model_name", "passed"],
    )
    accepted = counts.withColumn(
        "threshold_pct", F.explode(F.lit(list(thresholds_pct)))
    ).withColumn(
        "y_pred", F.when(F.col("passed") >= F.col("threshold_pct"), F.col("y_pred"))
    )
    group_cols = ["model_name", "threshold_pct"]
    review_share = F.col("n_skipped") / (F.col("n") + F.col("n_skipped"))
    return agreement(accepted, group_cols, weight="n").select(
        *group_cols, review_share.alias("review_share"), *SLICE_METRICS
    )
