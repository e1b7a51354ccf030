"""Tests for dataset splits and the underlying ranking, join and graph operators."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from rubric_spark import SplitConfig, add_split, split_frames
from rubric_spark.operators import joins, ranking
from rubric_spark.operators.splits import (
    add_folds,
    split_at_estimated_times,
    split_by_linked_groups,
)
from rubric_spark.queries import splitting as queries
from tests.support import (
    assert_same_rows,
    column,
    make_df,
    physical_plan,
    read_table_rows,
)

TIME_SPLIT_CONFIG = SplitConfig(mode="time")
TIMESTAMP_SCHEMA = "ingest_seq long, created_ts timestamp_ntz"


def make_prompts(spark, count):
    return spark.range(count * 3).select(
        F.concat(F.lit("P"), F.col("id") % max(count, 1)).alias("prompt_id")
    )


@pytest.mark.parametrize(
    ("keys", "sizes"),
    [(0, (0, 0, 0)), (1, (0, 0, 1)), (2, (0, 1, 1)), (30, (22, 4, 4))],
)
def test_key_splits_round_half_to_even_and_fill_test_split_first(spark, keys, sizes):
    split_dfs = split_frames(add_split(make_prompts(spark, keys)))
    assert tuple(len(set(column(df, "prompt_id"))) for df in split_dfs) == sizes


def test_key_splits_depend_on_seed_and_fractions_but_not_row_order(spark):
    df = make_prompts(spark, 100)
    assignment = dict(add_split(df).collect())
    assert (
        dict(
            add_split(
                df.repartition(5).sortWithinPartitions(F.desc("prompt_id"))
            ).collect()
        )
        == assignment
    )
    assert dict(add_split(df, SplitConfig(seed=1)).collect()) != assignment
    custom_assignment = dict(
        add_split(
            df, SplitConfig("by_group", 0.3, 0.1, group_col="prompt_id")
        ).collect()
    )
    assert Counter(custom_assignment.values()) == {"test": 30, "val": 10, "train": 60}


def test_split_assignment_does_not_shuffle(spark):
    assert "Exchange" not in physical_plan(add_split(make_prompts(spark, 10)))


@pytest.mark.parametrize("time_type", ["date", "timestamp", "string"])
def test_time_split_supports_date_timestamp_and_string_columns(spark, time_type):
    df = make_df(
        spark,
        "ingest_seq long, day date",
        [(i, date(2025, 1, 10 - i)) for i in range(10)],
    )
    split_df = add_split(
        df.withColumn("created_ts", F.col("day").cast(time_type)), TIME_SPLIT_CONFIG
    )
    assert column(split_df, "split") == ["test"] * 2 + ["val"] * 2 + ["train"] * 6


def test_split_raises_on_missing_column_or_empty_training_set(spark):
    empty_df = make_df(spark, TIMESTAMP_SCHEMA, [])
    with pytest.raises(ValueError, match="none for training"):
        add_split(empty_df, TIME_SPLIT_CONFIG)
    with pytest.raises(KeyError, match="created_ts"):
        add_split(empty_df.drop("created_ts"), TIME_SPLIT_CONFIG)
    with pytest.raises(KeyError, match="student_id"):
        add_split(empty_df, SplitConfig(mode="by_group"))


@pytest.mark.parametrize(("keys", "sizes"), [(3, [1, 1, 1]), (23, [4, 4, 5, 5, 5])])
def test_folds_are_balanced(spark, keys, sizes):
    folds = set(add_folds(make_prompts(spark, keys), "prompt_id", 5).collect())
    assert {fold for _, fold in folds} <= set(range(5))
    assert sorted(Counter(fold for _, fold in folds).values()) == sizes


def test_approx_cutoffs_are_within_tolerance_and_keep_ties_together(spark, data_dir):
    rows = queries.approx_time_split(spark, data_dir).collect()
    ((train_end, val_end),) = {(row.train_end, row.val_end) for row in rows}
    timestamps = [
        row["created_ts"]
        for row in read_table_rows(data_dir, "responses")
        if row["created_ts"]
    ]
    for cutoff, quantile in ((train_end, 0.7), (val_end, 0.85)):
        assert cutoff in timestamps
        assert (
            sum(ts < cutoff for ts in timestamps)
            <= (quantile + 0.001) * len(timestamps) + 1
        )
        assert (
            sum(ts <= cutoff for ts in timestamps)
            >= (quantile - 0.001) * len(timestamps) - 1
        )
    for row in rows:
        split_index = row.created_ts and (row.created_ts > train_end) + (
            row.created_ts > val_end
        )
        assert (
            row.split
            == {None: "unassigned", 0: "train", 1: "val", 2: "test"}[split_index]
        )


def test_cutoffs_are_null_when_all_timestamps_are_null(spark):
    row = split_at_estimated_times(
        make_df(spark, TIMESTAMP_SCHEMA, [(1, None)])
    ).first()
    assert row == (1, None, None, None, "unassigned")


def test_linked_groups_ignore_cross_column_matches_and_null_keys(spark):
    rows = [
        (1, "x", None),
        (2, None, "x"),
        (3, None, None),
        (4, None, None),
        (5, "x", None),
    ]
    linked_df = split_by_linked_groups(
        make_df(spark, "ingest_seq long, prompt_id string, student_id string", rows)
    )
    assert dict(linked_df.select("ingest_seq", "group_id").collect()) == {
        1: 1,
        2: 2,
        3: 3,
        4: 4,
        5: 1,
    }


def test_row_numbers_are_contiguous_with_skewed_sort_key(spark):
    df = spark.range(3000).select(
        F.when(F.col("id") % 2 == 0, 5).otherwise(F.col("id") % 11).alias("day"), "id"
    )
    numbered_rows = sorted(
        ranking.add_row_numbers(df, ["day", "id"], "number").collect()
    )
    assert [row.number for row in numbered_rows] == list(range(1, 3001))


@pytest.mark.parametrize("k", [2, 1200])
def test_top_k_prunes_groups_before_final_shuffle(spark, k):
    top_df = ranking.top_k_per_group(
        spark.range(6000).withColumn("odd", F.col("id") % 2), ["odd"], [F.desc("id")], k
    )
    assert sorted(top_df.select("id", "rank_no").collect(), reverse=True) == [
        (5999 - n, n // 2 + 1) for n in range(2 * k)
    ]
    assert "Partial" in physical_plan(top_df) or "xxhash64" in physical_plan(top_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    join_key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 3 == 1, F.col("id") % 500
    )
    df = spark.range(9000).withColumn("key", join_key)
    lookup_df = spark.range(400).select(
        (F.col("id") % 300).alias("key"), F.col("id").alias("value")
    )
    assert_same_rows(
        joins.salted_join(df, lookup_df, ["key"], "id", how).collect(),
        df.join(lookup_df, "key", how).collect(),
    )


def test_salting_distributes_hot_key_and_replicates_only_its_lookup_rows(spark):
    df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    salted_df, replicated_df = joins.salt_hot_keys(
        df, spark.range(10).toDF("key"), ["key"], "id", "salt"
    )
    assert (
        max(column(salted_df.groupBy("key", "salt").count(), "count"))
        < 1.5 * joins.ROWS_PER_SALT
    )
    assert Counter(column(replicated_df, "key")) == {
        0: 3000 // joins.ROWS_PER_SALT
    } | dict.fromkeys(range(1, 10), 1)
