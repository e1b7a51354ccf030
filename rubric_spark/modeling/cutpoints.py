"""Fit the thresholds that discretize a continuous score into a rubric score."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame

from rubric_spark.config import NUM_LABELS
from rubric_spark.functions.scores import is_finite
from rubric_spark.modeling.scorer import filter_labelled
from rubric_spark.operators.columns import named
from rubric_spark.operators.uncertainty import compute_kappa_from_counts

_NUM_QUANTILES = 500
_QUANTILE_ERROR = 0.1 / _NUM_QUANTILES


def apply_cut_points(score: Column, cut_points: Sequence[float]) -> Column:
    """Discretize a score by counting the cut points at or below it."""
    return sum((score >= cut).cast("int") for cut in cut_points)


def fit_cut_points(
    df: DataFrame, score_col: str, num_labels: int = NUM_LABELS
) -> list[float]:
    """Return ascending cut points whose weighted kappa on the labelled rows is at least that of plain rounding.

    Candidates are the rounding thresholds and the midpoints between score quantiles, so scores may be on any scale.
    Spark counts rows by human score and by bucket between adjacent candidates. Those few thousand counts give the
    exact kappa for any choice of cuts, so the search runs on the driver without further Spark jobs.
    """
    score = named(score_col).cast("double")
    scored_df = (
        filter_labelled(df, num_labels)
        .filter(is_finite(score))
        .select(score.alias("score"), "human_score")
    )
    quantiles = np.unique(
        scored_df.approxQuantile(
            "score", np.linspace(0, 1, _NUM_QUANTILES).tolist(), _QUANTILE_ERROR
        )
    )
    rounding_cuts = np.arange(num_labels - 1) + 0.5
    edges = np.unique(
        [-np.inf, *(quantiles[:-1] / 2 + quantiles[1:] / 2), *rounding_cuts, np.inf]
    )
    bucketed_df = Bucketizer(
        splits=edges.tolist(), inputCol="score", outputCol="step"
    ).transform(scored_df)
    cum_counts = np.zeros((len(edges), num_labels))
    for bucket, label, count in (
        bucketed_df.groupBy("step", "human_score").count().collect()
    ):
        cum_counts[int(bucket) + 1 :, label] += count

    offsets = np.arange(1, num_labels)
    quantile_cuts = np.searchsorted(
        cum_counts.sum(axis=1), np.cumsum(cum_counts[-1])[:-1]
    )
    distinct_cuts = (
        np.maximum.accumulate(
            (quantile_cuts - offsets).clip(0, len(edges) - 1 - num_labels)
        )
        + offsets
    )
    initial_cuts = (np.searchsorted(edges, rounding_cuts), distinct_cuts)
    best_cuts = max(
        (_optimize_cuts(cum_counts, start.tolist()) for start in initial_cuts),
        key=lambda cuts: _compute_kappa(cum_counts, cuts),
    )
    return edges[best_cuts].tolist()


def _compute_kappa(cum_counts: np.ndarray, cuts: list[int]) -> float:
    """Compute weighted kappa for ``cuts``; ``cum_counts[i, label]`` counts that label's rows below edge ``i``."""
    confusion = np.diff(cum_counts[[0, *cuts, -1]], axis=0)
    y_pred, y_true = np.nonzero(confusion)
    return float(
        np.nan_to_num(
            compute_kappa_from_counts(y_true, y_pred, confusion[y_pred, y_true]),
            nan=-np.inf,
        )
    )


def _optimize_cuts(cum_counts: np.ndarray, cuts: list[int]) -> list[int]:
    """Maximize kappa by coordinate ascent, moving each cut between its neighbours until no move improves it."""
    previous_cuts = None
    while cuts != previous_cuts:
        previous_cuts = cuts
        for index in range(len(cuts)):
            bounds = [0, *cuts, len(cum_counts) - 1]
            positions = range(bounds[index] + 1, bounds[index + 2])
            candidates = [
                [*cuts[:index], position, *cuts[index + 1 :]] for position in positions
            ]
            cuts = max(
                [cuts, *candidates],
                key=lambda candidate: _compute_kappa(cum_counts, candidate),
            )
    return cuts
