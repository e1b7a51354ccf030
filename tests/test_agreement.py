"""Tests for agreement metrics, their uncertainty, and calibration."""

import math
import random

import numpy as np
import pytest

from rubric_spark import add_decision, agreement, evaluate_by_slice
from rubric_spark.operators.uncertainty import fit_temperatures
from rubric_spark.queries import metrics as queries
from tests.support import assert_same_rows, make_df, read_table_rows

PAIRS_SCHEMA = "slice string, y_true int, y_pred int"
KAPPA_COLUMNS = ["weighted_kappa", "linear_kappa", "unweighted_kappa"]


def test_agreement_matches_known_values(spark):
    cases = {
        "identical": ([0, 1, 2, 3, 4], [0, 1, 2, 3, 4], (1.0, 1.0, 1.0, 1.0, 1.0)),
        "off by one": (
            [0, 1, 2, 3, 4],
            [0, 2, 2, 4, 4],
            (0.6, 1.0, 10 / 11, 16 / 21, 0.5),
        ),
        "gap in the labels": (
            [0, 1, 4, 4],
            [0, 4, 1, 4],
            (0.5, 0.5, 7 / 11, 3 / 7, 0.2),
        ),
        "opposite": ([0, 4], [4, 0], (0.0, 0.0, -1.0, -1.0, -1.0)),
        "one label": ([2, 2], [2, 2], (1.0, 1.0, None, None, None)),
        "no pair": ([None, 1], [3, None], (None,) * 5),
        "extreme codes": ([-(2**31)], [2**31 - 1], (0.0, 0.0, 0.0, 0.0, 0.0)),
        None: ([1], [2], (0.0, 1.0, 0.0, 0.0, 0.0)),
    }
    df = make_df(
        spark,
        PAIRS_SCHEMA,
        [
            (name, *pair)
            for name, (y, p, _) in cases.items()
            for pair in zip(y, p, strict=True)
        ],
    )
    metrics_df = agreement(df, ["slice"]).select(
        "slice", "strict_acc", "adjacent_acc", *KAPPA_COLUMNS
    )
    assert_same_rows(
        metrics_df.collect(),
        [(name, *expected) for name, (_, _, expected) in cases.items()],
    )


def test_large_pair_counts_do_not_overflow(spark):
    counts_df = make_df(
        spark,
        "y_true int, y_pred int, n long",
        [(y, p, 10**12) for y, p in [(0, 0), (1, 4), (4, 1), (4, 4)]],
    )
    assert_same_rows(
        agreement(counts_df, weight="n").select("n", *KAPPA_COLUMNS).collect(),
        [(4 * 10**12, 7 / 11, 3 / 7, 0.2)],
    )


def test_slices_are_sorted_by_descending_size_and_columns_are_configurable(spark):
    df = make_df(
        spark,
        "topic string, human int, model int",
        [("a", 1, 1), (None, 1, 2), (None, 2, 2), ("b", None, 1)],
    )
    slices = evaluate_by_slice(df, ["topic"], "human", "model").collect()
    assert [row[:3] for row in slices] == [(None, 2, 0.5), ("a", 1, 1.0)]


def test_decisions_from_logits(spark):
    cases = [
        ([0.0, math.log(3)], 1, 0.75),
        ([1e9, 1e9], 0, 0.5),
        ([1.0, math.nan, math.inf, math.nan], 1, None),
        ([-math.inf, 0.0], 1, None),
        ([1.0, None], None, None),
        ([], None, None),
        (None, None, None),
    ]
    df = add_decision(
        make_df(
            spark,
            "row int, logits array<double>",
            [(i, case[0]) for i, case in enumerate(cases)],
        )
    )
    assert_same_rows(
        df.drop("logits").collect(), [(i, *case[1:]) for i, case in enumerate(cases)]
    )


def log_loss(outputs, temperature):
    labels = np.array([label for label, _ in outputs])
    logits = np.array([values for _, values in outputs], np.longdouble)
    scaled = (logits - logits.max(axis=1, keepdims=True)) / temperature
    return np.mean(
        np.log(np.exp(scaled).sum(axis=1)) - scaled[np.arange(len(labels)), labels]
    )


def best_temperature(outputs):
    low, high = 0.05, 50.0
    if log_loss(outputs, low) == log_loss(outputs, 1) == log_loss(outputs, high):
        return 1.0
    for _ in range(80):
        mid1 = low + (high - low) / 3
        mid2 = high - (high - low) / 3
        low, high = (
            (low, mid2)
            if log_loss(outputs, mid1) <= log_loss(outputs, mid2)
            else (mid1, high)
        )
    return low


def test_temperatures_match_ternary_search(spark, data_dir):
    checkpoints = {}
    for row in read_table_rows(data_dir, "eval_logits"):
        finite_logits = [
            logit
            for logit in row["logits"] or []
            if logit is not None and math.isfinite(logit)
        ]
        if (
            row["y_true"] in range(5)
            and len(finite_logits) == len(row["logits"] or []) == 5
        ):
            checkpoints.setdefault((row["run_id"], row["epoch"]), {})[
                row["response_id"]
            ] = (row["y_true"], finite_logits)
    fitted_rows = queries.calibrate_confidence(spark, data_dir).collect()
    assert sorted(row[:2] for row in fitted_rows) == sorted(checkpoints)
    for row in fitted_rows:
        outputs = list(checkpoints[row[:2]].values())
        assert row.n == len(outputs)
        assert row.temperature == pytest.approx(best_temperature(outputs), rel=1e-6)
        assert row.loss_before == pytest.approx(float(log_loss(outputs, 1)), abs=1e-9)
        assert row.loss_after == pytest.approx(
            float(log_loss(outputs, row.temperature)), abs=1e-9
        )
        assert row.loss_after <= row.loss_before


def test_fits_temperatures_across_full_search_range(spark):
    # A binary classifier with 75% accuracy and logit margin m is calibrated at temperature m / ln 3.
    temperatures = [0.0501, 0.3, 1.0, 7.0, 49.9]
    outputs = [
        (str(t), label, [1000.0 + t * math.log(3), 1000.0])
        for t in temperatures
        for label in (0, 0, 0, 1)
    ]
    fitted_df = fit_temperatures(
        make_df(spark, "name string, y_true int, logits array<double>", outputs),
        ["name"],
        2,
    )
    assert sorted(row.temperature for row in fitted_df.collect()) == pytest.approx(
        temperatures, rel=1e-8
    )
