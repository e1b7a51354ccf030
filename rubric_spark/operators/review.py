"""Select responses for human review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.config import NUM_LABELS
from rubric_spark.functions.scores import is_valid_label
from rubric_spark.operators.columns import require_columns
from rubric_spark.operators.evaluation import get_latest_predictions
from rubric_spark.operators.joins import broadcast_if_small, salted_join
from rubric_spark.operators.model_input import add_normalized_text
from rubric_spark.operators.ranking import top_k_per_group
from rubric_spark.operators.retrieval import find_nearest_texts
from rubric_spark.operators.splits import filter_splits


def build_review_queue(
    flagged_df: DataFrame, predictions: DataFrame, size: int
) -> DataFrame:
    """Return the top ``size`` responses to review per model: flagged ones first, then by ascending confidence.

    ``flagged_df`` must have one row per response id. A null or NaN confidence is treated as the lowest.
    """
    candidates = flagged_df.select("ingest_seq", "response_id", "needs_review").join(
        get_latest_predictions(predictions), "response_id"
    )
    confidence = F.when(~F.isnan("confidence"), F.col("confidence"))
    priority_order = [
        F.desc("needs_review"),
        confidence.asc_nulls_first(),
        "ingest_seq",
    ]
    queue = top_k_per_group(candidates, ["model_name"], priority_order, size)
    return queue.select(
        "model_name",
        "rank_no",
        "ingest_seq",
        "response_id",
        "needs_review",
        "y_pred",
        "confidence",
    )


def find_largest_disagreements(
    predictions: DataFrame, responses: DataFrame, by: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` predictions furthest from the human score per group, with the response text if available.

    The text comes from the first ingested row of ``responses`` with that id. Those rows are identified from the key
    columns alone, so only their text is fetched.
    """
    abs_error = F.abs(F.col("y_true").cast("long") - F.col("y_pred"))
    errors = predictions.withColumn("gap", abs_error).filter(abs_error > 0)
    top_errors = top_k_per_group(errors, by, [F.desc("gap"), "prediction_id"], k)
    top_errors = top_errors.select(
        *by, "rank_no", "prediction_id", "response_id", "y_true", "y_pred", "gap"
    )
    top_errors = runtime.materialize(top_errors, "disagreements")
    first_seqs = responses.groupBy("response_id").agg(
        F.min("ingest_seq").alias("ingest_seq")
    )
    lookup_keys = first_seqs.join(
        top_errors.select("response_id").distinct(), "response_id", "left_semi"
    ).select("ingest_seq")
    matched_responses = responses.join(
        broadcast_if_small(runtime.materialize(lookup_keys, "wanted")),
        "ingest_seq",
        "left_semi",
    )
    texts = matched_responses.select("response_id", "response_text")
    return salted_join(
        top_errors, texts, ["response_id"], "prediction_id", "left"
    ).select(*top_errors.columns, "response_text")


def find_comparable_examples(
    df: DataFrame,
    predictions: DataFrame,
    k: int = 3,
    within: str = "prompt_id",
    num_labels: int = NUM_LABELS,
) -> DataFrame:
    """Return the ``k`` most similar human-scored train responses for each test response that a model mispredicts.

    ``df`` must have one row per response id and a ``split`` column; rows without a valid rubric score are ignored.
    Examples match the response on the ``within`` column, by default the prompt. Each response is queried once, however
    many models mispredict it. An error with no matching example produces one row with ``rank_no`` 0.
    """
    require_columns(df, "ingest_seq", "response_id", "human_score", within)
    labeled = add_normalized_text(
        df.filter(is_valid_label(F.col("human_score"), num_labels))
    )
    columns = dict.fromkeys(
        (
            "ingest_seq",
            "response_id",
            "human_score",
            within,
            "response_text_norm",
            "split",
        )
    )
    labeled = runtime.materialize(
        filter_splits(labeled, "train", "test").select(*columns), "scored", ["split"]
    )
    train = filter_splits(labeled, "train")
    test = filter_splits(labeled, "test")
    errors = test.join(get_latest_predictions(predictions), "response_id").filter(
        F.col("y_pred") != F.col("human_score")
    )
    errors = runtime.materialize(
        errors.select("model_name", "ingest_seq", "human_score", "y_pred"), "errors"
    )

    neighbors = runtime.materialize(
        find_nearest_texts(
            test.join(errors, "ingest_seq", "left_semi"), train, k, within
        ),
        "near",
    )
    example_scores = train.select(
        F.col("ingest_seq").alias("example"),
        F.col("human_score").alias("example_score"),
    )
    examples = salted_join(
        neighbors, example_scores, ["example"], "query"
    ).withColumnRenamed("query", "ingest_seq")
    return (
        errors.join(examples, "ingest_seq", "left")
        .select(
            *errors.columns,
            "rank_no",
            F.col("example").alias("example_seq"),
            "example_score",
            "similarity",
        )
        .fillna({"rank_no": 0})
    )


def add_route(scored_df: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Add a ``route`` column: ``human`` for flagged or low-confidence responses, otherwise ``auto``."""
    needs_human_review = F.col("needs_review") | (F.col("confidence") < min_confidence)
    return scored_df.withColumn(
        "route", F.when(needs_human_review, "human").otherwise("auto")
    )
