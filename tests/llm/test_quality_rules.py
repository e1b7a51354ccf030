"""Tests for text statistics, decision lists and the quality filter that combines them."""

import json
import random
from dataclasses import asdict

from pyspark.sql import functions as F

from rubric_spark.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from rubric_spark.llm.quality_rules import apply_quality_rules, learn_quality_rules
from rubric_spark.llm.queries import held_out, read
from rubric_spark.llm.text_statistics import RATIO_COLUMNS, add_text_statistics
from rubric_spark.runtime import materialize
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, column, make_documents, get_physical_plan

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_match_brute_force(spark):
    rng = random.Random(2)
    fragments = ["a", "b", "A", "#", "é😀", " ", " ", " ", "\n", "\r", "\t", "\u00a0"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        *("".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)),
    ]
    stats_df = add_text_statistics(make_documents(spark, texts))
    rows = sorted(stats_df.select("doc_id", *COUNT_COLUMNS).collect())
    assert [row[1:] for row in rows] == [
        brute_force.text_counts(text) for text in texts
    ]
    assert set(stats_df.filter("text is null").select(*RATIO_COLUMNS).first()) == {0.0}


def test_base_thresholds_at_boundary_values(spark):
    def make_distinct_words(count):
        return " ".join(f"w{i}" for i in range(count))

    texts = [
        None,
        make_distinct_words(49),
        make_distinct_words(50),
        f"{'x ' * 25}{make_distinct_words(25)}",
        f"{'x ' * 26}{make_distinct_words(25)}",
    ]
    result_df = apply_quality_rules(
        add_text_statistics(make_documents(spark, texts)), DecisionList()
    )
    assert column(result_df, "base_failed") == [True, True, False, False, True]
    assert column(result_df, "kept") == [False, False, True, True, False]


def test_sequential_covering_recovers_conjunctions_despite_label_noise(spark):
    rng = random.Random(3)
    points = [
        (rng.random(), rng.uniform(-50, 50), rng.random(), rng.random())
        for _ in range(6000)
    ]
    rows = [
        (
            *point,
            (point[0] > 0.6 and point[1] <= -10) or point[2] > 0.9,
            rng.random() < 0.03,
        )
        for point in points
    ]
    rows += [
        (None, float("nan"), float("-inf"), None, False, False),
        (0.5, 0.0, 0.5, 0.5, None, False),
    ] * 5
    df = spark.createDataFrame(rows, ["x", "y.z", "value", "idle", "truth", "flip"])
    model = learn_decision_list(
        df, ["x", "y.z", "value", "idle"], F.col("truth") != F.col("flip")
    )
    condition_sets = [
        {(cond.feature, cond.above) for cond in rule.conditions}
        for rule in model.rules[:2]
    ]
    assert sorted(condition_sets, key=len) == [
        {("value", True)},
        {("x", True), ("y.z", False)},
    ]
    assert df.filter(
        model.first_match().isNotNull() != F.col("truth")
    ).count() < 0.03 * len(rows)
    assert DecisionList.restore(json.loads(json.dumps(asdict(model)))) == model


def test_learns_one_rule_per_pattern_regardless_of_rule_count_or_length(spark):
    feature_cols = [f"x{i}" for i in range(19)]
    one_hot_patterns = [
        [int(i == active_idx) for i in range(19)] for active_idx in range(13)
    ]
    conjunction_patterns = [
        [0] * 13 + [int(i != inactive_idx) for i in range(6)]
        for inactive_idx in range(7)
    ]
    rows = [(*values, True) for values in (*one_hot_patterns, conjunction_patterns[6])]
    rows += [
        (*values, False) for values in (*conjunction_patterns[:6], *[[0] * 19] * 200)
    ]
    df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows * 60)], ["idle", *feature_cols, "bad"]
    )
    model = learn_decision_list(df.coalesce(2), ["idle", *feature_cols], F.col("bad"))
    assert sorted(len(rule.conditions) for rule in model.rules) == [1] * 13 + [6]
    assert df.filter(model.first_match().isNotNull() != F.col("bad")).count() == 0


def test_learns_no_rules_from_random_labels(spark):
    rng = random.Random(5)
    df = spark.createDataFrame(
        [(rng.random(), rng.random(), rng.random() < 0.4) for _ in range(900)], [*"xyz"]
    )
    assert learn_decision_list(df, ["x", "y"], F.col("z")) == DecisionList()


def test_reports_first_matching_rule_and_missing_values_never_match(spark):
    high_rule = Rule((Condition("x", True, 5.0),))
    range_rule = Rule((Condition("x", True, 1.0), Condition("x", False, 9.0)))
    df = spark.createDataFrame(
        [(7.0,), (5.0,), (1.0,), (None,), (float("nan"),)], "x double"
    )
    matches = df.select(DecisionList((high_rule, range_rule)).first_match()).collect()
    assert [row[0] for row in matches] == [
        "x > 5",
        "x > 1 and x <= 9",
        None,
        None,
        None,
    ]


def test_learns_no_rules_without_valid_labels(spark):
    stats_df = add_text_statistics(
        make_documents(spark, [" ".join(map(str, range(60)))] * 4)
    )
    labels_df = spark.createDataFrame(
        [(0, None), (1, 7), (None, 0), (2, 0), (2, 1), (3, 1)],
        "doc_id long, quality int",
    )
    assert (
        learn_quality_rules(stats_df, labels_df)
        == learn_quality_rules(stats_df, labels_df.limit(0))
        == DecisionList()
    )


def test_rules_generalize_to_held_out_documents(spark, sample_dir):
    lazy_stats_df = add_text_statistics(read(spark, sample_dir, "documents"))
    stats_df = materialize(lazy_stats_df, "statistics")
    labels_df = read(spark, sample_dir, "labels")
    rules = learn_quality_rules(stats_df, labels_df.filter(~held_out()))
    holdout_df = (
        apply_quality_rules(stats_df, rules)
        .filter(held_out() & ~F.col("base_failed"))
        .join(labels_df, "doc_id")
    )
    assert (
        holdout_df.agg(
            F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int"))
        ).first()[0]
        >= 0.97
    )
    plan = get_physical_plan(apply_quality_rules(lazy_stats_df, rules))
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("sort_array") == 1
