"""Test the linear scorers and their diagnostics on held-out rows."""

import math
from dataclasses import replace
from statistics import mean

import pytest
from pyspark.sql import functions as F

from rubric_spark import PromptConfig, Table
from rubric_spark.modeling.baselines import permute_labels
from rubric_spark.modeling.cutpoints import fit_cut_points
from rubric_spark.modeling.scorer import (
    FEATURES_COL,
    Scorer,
    ScorerConfig,
    with_features,
)
from rubric_spark.sources.readers import read_table
from tests.support import column, make_df

MIN_KAPPA = 0.6
FAST_CONFIG = ScorerConfig(l2=1.0, max_iter=5)


def sorted_ingest_seqs(rows):
    return sorted(row["ingest_seq"] for row in rows)


@pytest.mark.parametrize("scores", [[1, 1], [0, 2]])
def test_saved_scorer_returns_probabilities_for_unseen_labels(spark, output, scores):
    df = make_df(
        spark,
        "response_text string, human_score int",
        [*zip(["poor", "good"], scores), (None, 9), ("", None)],
    )
    scorer = Scorer.fit(df, ScorerConfig(num_labels=4, l2=0.1, max_iter=5))
    scorer.save(spark, output)
    predictions = Scorer.load(spark, output).predict(df).collect()
    assert predictions == scorer.predict(df).collect()
    assert [row.y_pred for row in predictions[:2]] == scores
    assert all(
        len(row.probabilities) == 4 and math.isclose(sum(row.probabilities), 1)
        for row in predictions
    )


def test_token_ids_map_to_features_without_collisions(spark):
    token_ids = [5, 5 + 2**13, 5 + 2**15, 50256]
    features_df = with_features(
        make_df(spark, "ids array<int>", [(token_ids + token_ids,)]), F.col("ids")
    )
    assert column(features_df, FEATURES_COL) == [[*token_ids, -7]]


def test_fit_requires_labelled_rows(spark):
    with pytest.raises(ValueError, match="no labelled rows"):
        Scorer.fit(
            make_df(
                spark,
                "response_text string, human_score int",
                [("text", None), ("text", 9)],
            )
        )


def test_permute_labels_reorders_labels_and_preserves_counts(spark):
    df = spark.range(100).select(
        F.col("id").alias("ingest_seq"),
        (2 * (F.col("id") >= 30).cast("int")).alias("human_score"),
    )
    permuted_labels = column(permute_labels(df, [30, 0, 70, 0], seed=1), "human_score")
    assert permuted_labels != sorted(permuted_labels) == column(df, "human_score")


@pytest.mark.parametrize(
    "scores",
    [
        [-1e300, 1.9, 2.0, 2.1, 2.2],
        [10.0, 30.0, 50.0, 70.0, 90.0],
        [2.001, 2.003, 2.005, 2.007, 2.009],
    ],
)
def test_cut_points_separate_scores_on_any_scale_and_fall_back_to_rounding(
    spark, scores
):
    schema = "score double, human_score int"
    cut_points = fit_cut_points(
        make_df(spark, schema, [*zip(scores, range(5)), (math.nan, 0), (2.0, 9)]),
        "score",
    )
    assert [
        sum(cut_point <= score for cut_point in cut_points) for score in scores
    ] == list(range(5))
    assert fit_cut_points(make_df(spark, schema, []), "score") == [0.5, 1.5, 2.5, 3.5]
