"""Fitting a scorer on many rows must not collect gradients, even with a small vocabulary. All rows are synthetic."""

from dataclasses import replace

import pytest
from pyspark.ml.classification import LogisticRegression

from rubric_spark.modeling.baselines import compare_with_baselines
from rubric_spark.modeling.scorer import Scorer, ScorerConfig
from rubric_spark.sources.store import Table
from rubric_spark.streaming.feeds import replay
from rubric_spark.streaming.scores import read_scored, score_feed
from tests.support import column

N_TRAIN, N_HELD_OUT = 60_000, 100
CONFIG = ScorerConfig(max_iter=2)


def make_responses(spark, start, count, split):
    """Generate responses whose second sentence encodes the score (ingest_seq modulo 5)."""
    return spark.range(start, start + count, numPartitions=2).selectExpr(
        "id AS ingest_seq",
        "concat('r', id) AS response_id",
        "'p' AS prompt_id",
        "'Why?' AS prompt_text",
        "concat('Topic', id % 101, '. Reason', id % 5) AS response_text",
        "int(id % 5) AS human_score",
        f"'{split}' AS split",
    )


def assert_all_predictions_correct(scored_df, expected_count=N_HELD_OUT):
    assert [row.y_pred == row.ingest_seq % 5 for row in scored_df.collect()] == [
        True
    ] * expected_count


@pytest.fixture(scope="module", autouse=True)
def no_collected_gradients():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            LogisticRegression,
            "fit",
            lambda *_: pytest.fail("MLlib collects every gradient"),
        )
        yield


@pytest.fixture(scope="module")
def rows(spark):
    val_df = make_responses(spark, N_TRAIN, N_HELD_OUT, "val")
    test_df = make_responses(spark, 2 * N_TRAIN, N_HELD_OUT, "test")
    return make_responses(spark, 0, N_TRAIN, "train").union(val_df).union(test_df)


@pytest.fixture(scope="module")
def model_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("many-rows") / "model")
    Scorer.fit(make_responses(spark, 0, N_TRAIN, "train"), CONFIG).save(spark, path)
    return path


@pytest.fixture(scope="module")
def delivery(spark):
    return make_responses(spark, 3 * N_TRAIN, N_HELD_OUT, "new").drop(
        "split", "human_score"
    )


def test_score_feed_predicts_correct_scores(spark, model_path, delivery, output):
    delivery.write.parquet(f"{output}/feed")
    score_feed(
        model_path, replay(spark, f"{output}/feed", delivery.schema), output
    ).awaitTermination()
    assert_all_predictions_correct(read_scored(spark, output))


def test_text_scorer_outperforms_shuffled_label_baseline(rows):
    comparison_df = compare_with_baselines(
        rows.filter("split = 'train'"), rows.filter("split = 'test'"), CONFIG
    )
    metrics_by_scorer = {row.scorer: row for row in comparison_df.collect()}
    assert [row.n_train for row in metrics_by_scorer.values()] == [N_TRAIN] * 4
    assert (
        metrics_by_scorer["text"].strict_acc == 1
        and metrics_by_scorer["shuffled_labels"].strict_acc < 0.6
    )
