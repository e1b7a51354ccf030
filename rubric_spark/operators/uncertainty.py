"""Confidence intervals for agreement metrics, and calibration of model confidence."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from numpy.polynomial import Chebyshev
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubric_spark.config import NUM_LABELS
from rubric_spark.functions.scores import is_valid_label, has_valid_logits
from rubric_spark.operators.agreement import (
    filter_complete_pairs,
    compute_confusion_counts,
)

MIN_TEMPERATURE, MAX_TEMPERATURE = 0.05, 50.0

# The loss is evaluated on a log-spaced temperature grid, padded beyond both limits so that every interval has
# neighbouring points to interpolate from.
_STEPS, _MARGIN = 48, 5
_LOG_STEP = math.log(MAX_TEMPERATURE / MIN_TEMPERATURE) / _STEPS
_LOG_TEMPERATURES = math.log(MIN_TEMPERATURE) + _LOG_STEP * np.arange(
    -_MARGIN, _STEPS + _MARGIN + 1
)

# Draw resamples in batches to keep memory usage low, even on a scale with hundreds of scores.
_RESAMPLE_BATCH_SIZE = 100


def compute_kappa_from_counts(
    y_true: np.ndarray, y_pred: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute weighted kappa for each row of confusion matrix cell ``counts``, or NaN where it is undefined."""
    i, j = np.unique(np.concatenate([y_true, y_pred]), return_inverse=True)[1].reshape(
        2, -1
    )
    counts = counts.astype(float)
    n = counts.sum(axis=-1)
    expected_disagreement = n * (counts @ (i * i + j * j)) - 2 * (counts @ i) * (
        counts @ j
    )
    return 1 - n * (counts @ (i - j) ** 2) / np.where(
        expected_disagreement > 0, expected_disagreement, np.nan
    )


def bootstrap_kappa_intervals(
    df: DataFrame,
    by: Sequence[str],
    confidence_level: float = 0.95,
    num_resamples: int = 4000,
    seed: int = 42,
) -> DataFrame:
    """Compute ``weighted_kappa`` per group with a percentile bootstrap interval (``kappa_low``, ``kappa_high``).

    Sampling n pairs with replacement is equivalent to one multinomial draw over the confusion matrix cells, so the
    input is scanned once and the cost of a resample does not depend on the number of pairs.
    """

    def bootstrap_group(pdf: pd.DataFrame) -> pd.DataFrame:
        y_true, y_pred, counts = (
            pdf.sort_values(["y_true", "y_pred"])[["y_true", "y_pred", "n"]]
            .to_numpy()
            .T
        )
        n = counts.sum()
        rng = np.random.default_rng(seed)
        offsets = range(0, num_resamples, _RESAMPLE_BATCH_SIZE)
        batches = (
            rng.multinomial(
                n, counts / n, min(_RESAMPLE_BATCH_SIZE, num_resamples - offset)
            )
            for offset in offsets
        )
        kappas = np.concatenate(
            [compute_kappa_from_counts(y_true, y_pred, batch) for batch in batches]
        )
        low, high = pd.Series(kappas).quantile(
            [(1 - confidence_level) / 2, (1 + confidence_level) / 2]
        )
        kappa = float(compute_kappa_from_counts(y_true, y_pred, counts))
        return pdf.head(1)[list(by)].assign(
            n=n, weighted_kappa=kappa, kappa_low=low, kappa_high=high
        )

    counts_df = compute_confusion_counts(filter_complete_pairs(df), by)
    schema = f"{counts_df.select(*by).schema.toDDL()}, n long, weighted_kappa double, kappa_low double, kappa_high double"
    return counts_df.groupBy(*by).applyInPandas(bootstrap_group, schema)


def fit_temperatures(
    df: DataFrame, by: Sequence[str], num_labels: int = NUM_LABELS
) -> DataFrame:
    """Fit the ``temperature`` that minimizes the log loss of ``logits`` against ``y_true`` in each group.

    Also returns ``n``, the number of rows with a valid label and logits, and the loss before and after scaling (Guo
    et al., "On calibration of modern neural networks", 2017). A single aggregation evaluates the loss and its slope
    on a fixed temperature grid for all groups. The loss is smooth and has a single minimum, so interpolating between
    grid points locates it to about eight digits without a second scan.
    """
    logits = F.col("logits")
    # Subtract the row's maximum logit so that no exponent is positive, which prevents overflow.
    shifted_logits = {
        f"gap_{label}": logits[label] - F.col("largest") for label in range(num_labels)
    }
    scales = [1.0, *np.exp(-_LOG_TEMPERATURES).tolist()]
    scaled_df = (
        df.where(
            is_valid_label(F.col("y_true"), num_labels)
            & has_valid_logits(logits, num_labels)
        )
        .withColumn("largest", F.array_max(logits))
        .withColumns(
            {**shifted_logits, "true_gap": logits[F.col("y_true")] - F.col("largest")}
        )
        .select(
            *by,
            *shifted_logits,
            "true_gap",
            F.posexplode(F.lit(scales)).alias("point", "scale"),
        )
        .withColumns(
            {
                f"weight_{name}": F.exp(F.col(name) * F.col("scale"))
                for name in shifted_logits
            }
        )
    )
    sum_exp = sum(F.col(f"weight_{name}") for name in shifted_logits)
    expected_shifted_logit = (
        sum(F.col(f"weight_{name}") * F.col(name) for name in shifted_logits) / sum_exp
    )
    loss_curves_df = scaled_df.groupBy(*by, "point").agg(
        F.count("*").alias("n"),
        F.avg(F.log(sum_exp) - F.col("true_gap") * F.col("scale")).alias("loss"),
        F.avg(F.col("true_gap") - expected_shifted_logit).alias("slope"),
        F.bool_or(sum(map(F.col, shifted_logits)) < 0).alias("varies"),
    )

    def minimize_loss(curve: pd.DataFrame) -> pd.DataFrame:
        curve = curve.sort_values("point")
        unscaled, grid = curve.iloc[0], curve.iloc[1:]
        best = (
            _find_best_temperature(grid.loss.to_numpy(), grid.slope.to_numpy())
            if unscaled.varies
            else (1.0, unscaled.loss)
        )
        return curve.head(1)[[*by, "n"]].assign(
            temperature=best[0],
            loss_before=unscaled.loss,
            loss_after=min(best[1], unscaled.loss),
        )

    schema = f"{loss_curves_df.select(*by).schema.toDDL()}, n long, temperature double, loss_before double, loss_after double"
    return loss_curves_df.groupBy(*by).applyInPandas(minimize_loss, schema)


def _find_best_temperature(loss: np.ndarray, slope: np.ndarray) -> tuple[float, float]:
    """Return the optimal temperature and its loss. ``slope`` is positive where the loss increases with temperature."""
    min_idx, max_idx = _MARGIN, _MARGIN + _STEPS
    if slope[min_idx] >= 0:
        return MIN_TEMPERATURE, loss[min_idx]
    if slope[max_idx] <= 0:
        return MAX_TEMPERATURE, loss[max_idx]
    sign_change_idx = min_idx + int(np.argmax(slope[min_idx:] > 0))
    window = slice(sign_change_idx - _MARGIN - 1, sign_change_idx + _MARGIN + 1)
    loss_poly, slope_poly = (
        Chebyshev.fit(_LOG_TEMPERATURES[window], y[window], 2 * _MARGIN + 1)
        for y in (loss, slope)
    )
    low, high = _LOG_TEMPERATURES[sign_change_idx - 1 : sign_change_idx + 1]
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (low, mid) if slope_poly(mid) > 0 else (mid, high)
    return math.exp(low), float(loss_poly(low))
