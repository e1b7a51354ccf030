"""Tests for grouped splits that are balanced by row count and assign each key to a single split."""

import hashlib
import random

import pytest

from rubric_spark import PrepareConfig, SplitConfig, add_split, prepare
from rubric_spark.operators import joins
from rubric_spark.sources.readers import read_table
from tests.support import make_df, physical_plan

ROW_BALANCED_CONFIG = SplitConfig(balance="rows")


def make_grouped_df(spark, sizes):
    keys = [key for key, size in sizes.items() for _ in range(size)]
    return make_df(spark, "ingest_seq long, prompt_id string", enumerate(keys))


def collect_assignment(df):
    pairs = df.select("prompt_id", "split").distinct().collect()
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def reference_assignment(sizes, config):
    sorted_keys = sorted(
        sizes, key=lambda key: hashlib.md5(f"{config.seed}:{key}".encode()).hexdigest()
    )
    assignment = dict.fromkeys(sizes, "train")
    for split, fraction in (("test", config.test_size), ("val", config.val_size)):
        capacity = round(sum(sizes.values()) * fraction)
        for key in sorted_keys:
            if assignment[key] == "train" and sizes[key] <= capacity:
                assignment[key], capacity = split, capacity - sizes[key]
        assert capacity < min(
            size for key, size in sizes.items() if assignment[key] == "train"
        )
    return assignment


@pytest.mark.parametrize(
    ("keys", "smallest", "config"),
    [
        (9000, 1, ROW_BALANCED_CONFIG),
        (150, 7, SplitConfig(test_size=0.3, val_size=0.05, seed=3, balance="rows")),
    ],
)
def test_assignment_matches_greedy_reference(spark, keys, smallest, config):
    rng = random.Random(keys)
    sizes = {
        f"P{i}": min(int(smallest * rng.paretovariate(1.2)), 900) for i in range(keys)
    }
    sizes[""] = sum(sizes.values()) // 2
    df = add_split(make_grouped_df(spark, sizes | {None: 50}).repartition(3), config)
    assert collect_assignment(df) == reference_assignment(sizes, config) | {
        None: "unassigned"
    }


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ({}, []),
        ({"a": 5}, ["test"]),
        ({"a": 30, "b": 20, "c": 50}, ["val", "test", "train"]),
        ({"a": 10, "b": 50, "c": 40}, ["test", "train", "val"]),
    ],
)
def test_empty_split_falls_back_to_smallest_remaining_group(spark, sizes, expected):
    assert collect_assignment(
        add_split(make_grouped_df(spark, sizes), ROW_BALANCED_CONFIG)
    ) == dict(zip(sizes, expected))


def test_salted_shuffle_join_matches_broadcast_join(spark, monkeypatch):
    sizes = {"hot": 3000} | {f"P{i}": 1 + i % 9 for i in range(400)}
    broadcast_df = add_split(make_grouped_df(spark, sizes), ROW_BALANCED_CONFIG)
    assert "Exchange hashpartitioning" not in physical_plan(broadcast_df)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    salted_df = add_split(make_grouped_df(spark, sizes), ROW_BALANCED_CONFIG)
    assert "_salt" in physical_plan(salted_df)
    assert sorted(salted_df.collect()) == sorted(broadcast_df.collect())


def test_prepare_balances_splits_on_retained_rows(spark, sample_dir):
    df = prepare(
        read_table(spark, sample_dir, "responses"),
        PrepareConfig(tokenizer=None, split=ROW_BALANCED_CONFIG),
    )
    sizes = dict(
        df.filter("prompt_id is not null").groupBy("prompt_id").count().collect()
    )
    assert collect_assignment(df) == reference_assignment(
        sizes, ROW_BALANCED_CONFIG
    ) | {None: "unassigned"}
