"""Baseline sanity checks: a scorer should outperform predictors that cannot learn from the text content."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.functions.ordering import shuffle_key
from rubric_spark.modeling.scorer import (
    FEATURES_COL,
    Scorer,
    ScorerConfig,
    add_features,
    filter_labelled,
)
from rubric_spark.operators.agreement import agreement
from rubric_spark.operators.columns import create_values_df, unpivot_columns
from rubric_spark.operators.evaluation import add_length_bin
from rubric_spark.operators.ranking import assign_parts_by_rank
from rubric_spark.operators.splits import COARSE_KEY_BITS


def compare_with_baselines(
    train: DataFrame,
    test: DataFrame,
    config: ScorerConfig = ScorerConfig(),
    seed: int = 42,
) -> DataFrame:
    """Return test set agreement metrics for the ``text`` scorer and three baselines.

    ``shuffled_labels`` is the same scorer trained on permuted labels. ``majority`` and ``length_only`` predict the most
    frequent training score, overall and within the response's length bin respectively. Ties go to the lower score.
    """

    def prepare_examples(df: DataFrame) -> DataFrame:
        featurized = add_length_bin(
            add_features(filter_labelled(df, config.num_labels), config)
        )
        return featurized.select("ingest_seq", "human_score", "len_bin", FEATURES_COL)

    spark = train.sparkSession
    with runtime.cached(prepare_examples(train)) as examples:
        overall_counts, counts_by_bin = _count_scores(examples)
        shuffled = permute_labels(
            examples,
            [overall_counts[label] for label in range(config.num_labels)],
            seed,
        )
        scorers = runtime.run_concurrently(
            spark, lambda df: Scorer.fit_features(df, config), [examples, shuffled]
        )

    predictions = prepare_examples(test)
    for name, scorer in zip(("text", "shuffled_labels"), scorers, strict=True):
        predictions = scorer.predict_features(predictions).withColumnRenamed(
            "y_pred", name
        )
    prediction_exprs = {
        "text": F.col("text"),
        "shuffled_labels": F.col("shuffled_labels"),
        "majority": F.lit(_get_majority_score(overall_counts)),
        "length_only": _predict_by_length(
            counts_by_bin, _get_majority_score(overall_counts)
        ),
    }
    unpivoted = predictions.select(
        "human_score", unpivot_columns("scorer", "y_pred", prediction_exprs)
    )
    with_all_scorers = unpivoted.unionByName(
        create_values_df(spark, "scorer", list(prediction_exprs)),
        allowMissingColumns=True,
    )
    return agreement(with_all_scorers, ["scorer"], "human_score").select(
        "scorer",
        F.lit(overall_counts.total()).cast("long").alias("n_train"),
        F.col("n").alias("n_test"),
        "strict_acc",
        "weighted_kappa",
    )


def permute_labels(df: DataFrame, label_counts: list[int], seed: int) -> DataFrame:
    """Reassign ``human_score`` in a seeded pseudo-random row order, preserving the count of each score."""
    permuted_score = assign_parts_by_rank(
        df,
        [shuffle_key(F.col("ingest_seq"), seed)],
        lambda _: label_counts,
        COARSE_KEY_BITS,
    )
    return df.withColumn("human_score", permuted_score)


def _count_scores(
    examples: DataFrame,
) -> tuple[Counter[int], dict[str | None, Counter[int]]]:
    """Count each score overall and per length bin. Only one row per bin and score is collected to the driver."""
    counts_by_bin: dict[str | None, Counter[int]] = {}
    for len_bin, score, count in (
        examples.groupBy("len_bin", "human_score").count().collect()
    ):
        counts_by_bin.setdefault(len_bin, Counter())[score] = count
    return sum(counts_by_bin.values(), Counter()), counts_by_bin


def _get_majority_score(counts: Counter[int]) -> int:
    return min(counts, key=lambda score: (-counts[score], score))


def _predict_by_length(
    counts_by_bin: dict[str | None, Counter[int]], fallback: int
) -> Column:
    bin_predictions = [
        F.when(F.col("len_bin").eqNullSafe(len_bin), _get_majority_score(counts))
        for len_bin, counts in counts_by_bin.items()
    ]
    return F.coalesce(*bin_predictions, F.lit(fallback))
