"""Check the physical plan properties that jobs need to scale, with Spark planning as if all tables were large."""

import re

import pytest
from pyspark.sql import functions as F

from rubric_spark import (
    PrepareConfig,
    PromptConfig,
    Table,
    TokenizerConfig,
    prepare,
    run_preparation,
    runtime,
    tokenize,
)
from rubric_spark.operators import dedupe, tokenization
from rubric_spark.operators.model_input import add_model_text
from rubric_spark.operators.splits import filter_splits
from rubric_spark.queries import (
    intake,
    metrics,
    preparation,
    reporting,
    splitting,
    tokens,
)
from rubric_spark.queries.inputs import load_split_responses
from rubric_spark.sources.readers import read_table
from tests.support import assert_same_rows, column, make_df, physical_plan


@pytest.fixture
def cluster(spark, monkeypatch):
    """Return a session with small-table optimizations, including automatic broadcast joins, disabled."""
    monkeypatch.setattr(runtime, "SMALLEST_SCAN_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def shuffled_columns(capsys):
    """Return a function that lists the input column names of each shuffle in a DataFrame's plan."""

    def get_shuffled_columns(df):
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
        )
        return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]

    return get_shuffled_columns


def name(query):
    return query.__name__


@pytest.mark.parametrize(
    "query",
    [preparation.qc_flags, tokens.chunk_tokens, splitting.split_by_group],
    ids=name,
)
def test_row_level_stages_avoid_shuffles_and_python_udfs(cluster, odd_dir, query):
    assert not re.search("Exchange|Python", physical_plan(query(cluster, odd_dir)))


def test_filters_are_pushed_down_through_normalization(cluster, odd_dir):
    plan = physical_plan(
        add_model_text(read_table(cluster, odd_dir, "responses")).filter(
            "prompt_id = 'P1'"
        )
    )
    assert "PushedFilters: [IsNotNull(prompt_id), EqualTo(prompt_id,P1)]" in plan
    assert "Exchange" not in plan and plan.count("_compose(") == 1


def test_prepare_shuffles_text_once_and_never_shuffles_tokens(
    cluster, odd_dir, shuffled_columns
):
    shuffles = shuffled_columns(prepare(read_table(cluster, odd_dir, "responses")))
    assert sum("response_text" in columns for columns in shuffles) == 1
    assert not any({"model_text", "tok_input_ids"} & columns for columns in shuffles)


def test_run_preparation_does_not_shuffle_text(
    cluster, odd_dir, output, shuffled_columns, monkeypatch
):
    written_dfs, replace = [], Table.replace
    monkeypatch.setattr(
        Table, "replace", lambda table, df: written_dfs.append(df) or replace(table, df)
    )
    run_preparation(
        read_table(cluster, odd_dir, "responses"), output, PrepareConfig(tokenizer=None)
    )
    assert len(written_dfs) == 2
    assert not any(
        "response_text" in columns
        for df in written_dfs
        for columns in shuffled_columns(df)
    )


@pytest.mark.parametrize("most", [0, 100])
def test_deduplication_result_is_independent_of_max_listed_duplicates(
    spark, monkeypatch, most
):
    monkeypatch.setattr(dedupe, "MAX_LISTED_DUPLICATES", most)
    earliest_rows = [(1, "a"), (1, "a"), (2, None), (6, "")]
    duplicates = [(3, "a"), (3, "a"), (4, None), (None, "b")]
    df = make_df(
        spark, "ingest_seq long, response_id string", duplicates + earliest_rows
    )
    assert_same_rows(dedupe.deduplicate_in_place(df).collect(), earliest_rows)
    assert_same_rows(dedupe.later_duplicates(df).collect(), duplicates)


def test_longest_padding_encodes_each_text_once(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("array<int>")
    def encode_spy(text):
        call_count.add(1)
        return [7] * len(text)

    monkeypatch.setattr(
        tokenization, "encode", lambda text, vocabulary: encode_spy(text)
    )
    padded_df = tokenize(
        make_df(spark, "model_text string", [("a",), ("abc",)]),
        TokenizerConfig(padding="longest"),
    )
    assert sorted(column(padded_df, "tok_attention_mask")) == [[1, 1, 1, 0, 0], [1] * 5]
    assert call_count.value == 2


@pytest.mark.parametrize(
    ("long_text", "length", "copies"),
    [("word " * 30, 8, 0), (" information" * 3, 5, 1)],
)
def test_padding_skips_materialization_when_text_reaches_max_length(
    spark, monkeypatch, long_text, length, copies
):
    calls, materialize = [], runtime.materialize
    monkeypatch.setattr(
        runtime, "materialize", lambda *args: calls.append(args) or materialize(*args)
    )
    df = make_df(spark, "model_text string", [("a",), (None,), (long_text,)])
    padded_df = tokenize(df, TokenizerConfig(padding="longest", max_length=8))
    assert (
        list(map(len, column(padded_df, "tok_input_ids"))) == [length] * 3
        and len(calls) == copies
    )


def test_error_examples_filters_text_with_broadcast_semi_join(cluster, odd_dir):
    plan = physical_plan(metrics.error_examples(cluster, odd_dir))
    assert not re.search(r"Aggregate.*response_text", plan)
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi.*\n(.*(Filter|Project).*\n)*.*FileScan.*response_text",
        plan,
    )


@pytest.mark.parametrize(
    "query",
    [
        reporting.run_report,
        reporting.dataset_summary,
        reporting.qc_threshold_sweep,
        reporting.length_bin_profile,
        reporting.preview_rows,
        tokens.truncation_loss_by_prompt,
        metrics.review_queue,
        intake.load_responses,
    ],
    ids=name,
)
def test_reports_do_not_shuffle_text(cluster, odd_dir, shuffled_columns, query):
    df = query(cluster, odd_dir)
    assert not any("response_text" in columns for columns in shuffled_columns(df))
    assert not re.search(r"min_by\((response|prompt|model)_text", physical_plan(df))


def test_split_filter_is_applied_before_shuffle(cluster, odd_dir):
    plan = physical_plan(filter_splits(load_split_responses(cluster, odd_dir), "test"))
    assert re.search(r"Exchange .*\n.*Filter .*created_ts.*\n.*FileScan", plan)


def test_metrics_prune_columns_and_partially_aggregate_before_shuffle(cluster, odd_dir):
    plan = physical_plan(metrics.evaluate_by_prompt(cluster, odd_dir))
    assert (
        "ReadSchema: struct<prompt_id:string,model_name:string,y_true:int,y_pred:int>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(y_true), IsNotNull(y_pred)]" in plan
    assert plan.rindex("Exchange") < plan.rindex("partial_count")
