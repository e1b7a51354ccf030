"""Conformal score set tests: exact thresholds and coverage guarantees."""

import math
import random

import pytest
from pyspark.sql import functions as F
from rubric_spark.operators import ranking
from tests.support import column, make_df

PREDICTIONS_SCHEMA = (
    "ingest_seq long, split string, human_score int, probabilities array<double>"
)


def make_overconfident_predictions(count):
    """Simulate an overconfident model by cubing the true class weights and normalizing them."""
    rng, rows = random.Random(8), []
    for seq in range(count):
        weights = [rng.random() ** 3 for _ in range(5)]
        probabilities = [
            weight**3 / sum(weight**3 for weight in weights) for weight in weights
        ]
        rows.append(
            (
                seq,
                ("val", "test", "train")[seq % 3],
                rng.choices(range(5), weights)[0],
                probabilities,
            )
        )
    return rows


def test_find_nth_smallest_is_exact_for_doubles(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SORT_LIMIT", 3)
    boundary_values = [
        math.nextafter(power, towards)
        for power in (2.0**-40, 0.5, 1.0)
        for towards in (0, power, 2)
    ]
    values = sorted([0.0, 5e-324, 1e-300, 0.3, 0.3, 0.3, 0.3, 0.3, *boundary_values])
    df = make_df(spark, "value double", [(value,) for value in values]).coalesce(1)
    for rank in (0, 1, 2, 3, 4, 5, 6, 9, 12, 13, 15, 17, 18):
        expected = values[rank - 1] if 1 <= rank <= len(values) else None
        assert ranking.find_nth_smallest(df, F.col("value"), lambda _, n=rank: n) == (
            len(values),
            expected,
        )
