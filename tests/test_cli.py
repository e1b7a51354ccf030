"""CLI tests: options are passed to the jobs, and one job's output can be used as the next job's input."""

import json
import shutil

import pytest

from rubric_spark import PromptConfig, Table, cli
from rubric_spark.sources.readers import table_path
from rubric_spark.sources.store import read_report
from rubric_spark.streaming.matching import read_matches
from rubric_spark.streaming.monitors import daily_quality
from rubric_spark.streaming.scores import read_scored
from tests.support import column


@pytest.fixture
def run(spark, output, capsys):
    def run_job(arguments, input_path):
        cli.main([*arguments.split(), "--input", str(input_path), "--output", output])
        return json.loads(capsys.readouterr().out)

    return run_job


def test_prepare_applies_cli_options(spark, odd_dir, output, run):
    options = "--prompt-mode template --use-prompt-text --max-length 12 --chunking --chunk-size 8 --split-mode time"
    assert run(f"prepare {options}", table_path(odd_dir, "responses")) == read_report(
        spark, output
    )
    for row in Table(spark, f"{output}/prepared").read().collect():
        assert row.model_text.startswith("PROMPT: ")
        assert (len(row.tok_input_ids), row.num_chunks) == (12, 2)
        assert row.split != "unassigned"


@pytest.mark.parametrize(
    ("arguments", "table", "message"),
    [
        ("prepare --test-size 0.8", "responses", "shares must be positive"),
        ("prepare", "documents", "response_id, prompt_id, response_text"),
        ("prepare", "absent", "absent.parquet"),
        ("score --model nowhere", "responses", "nowhere"),
        ("stream score", "responses", "needs --model"),
    ],
)
def test_invalid_input_exits_with_error_message(
    odd_dir, run, capsys, arguments, table, message
):
    with pytest.raises(SystemExit):
        run(arguments, table_path(odd_dir, table))
    assert message in capsys.readouterr().err


def test_columns_are_mapped(spark, odd_dir, output, run):
    mapping = "--column response_id=doc_id --column prompt_id=source --column response_text=text"
    report = run(
        f"chunk-documents {mapping} --chunk-size 64", table_path(odd_dir, "documents")
    )
    assert (
        list(map(len, column(Table(spark, f"{output}/chunks").read(), "input_ids")))
        == [64] * report["chunks"]
    )


@pytest.fixture
def inbox(odd_dir, tmp_path):
    def make_input_dir(table):
        (tmp_path / table).mkdir()
        shutil.copy(table_path(odd_dir, table), tmp_path / table)
        return tmp_path / table

    return make_input_dir


def test_stream_processes_all_available_input(spark, output, run, inbox):
    run("stream quality", inbox("responses"))
    assert sum(column(daily_quality(spark, output).read(), "n")) == 240


def test_stream_score_uses_trained_model(spark, odd_dir, output, run, inbox):
    report = run("train --hash-bits 10 --max-iter 2", table_path(odd_dir, "responses"))
    assert (
        report["settings"]["hash_bits"],
        report["iterations"],
        report["converged"],
    ) == (10, 2, False)
    run(f"stream score --model {output}/model", inbox("new_responses"))
    assert column(read_scored(spark, output), "model_id") == [report["model_id"]] * 60


def test_prepare_output_feeds_downstream_jobs(spark, odd_dir, tmp_path, output, run):
    prepared_dir = tmp_path / "stored"
    report = run(
        "prepare --prompt-mode template --balance rows --digests",
        table_path(odd_dir, "responses"),
    )
    assert report["digests"] and report["settings"]["split"]["balance"] == "rows"
    shutil.copytree(output, prepared_dir)
    assert sum(run("verify", prepared_dir).values()) == 240
    assert (
        run(f"compare --old {prepared_dir} --columns split", prepared_dir)["unchanged"]
        == report["stages"]["after_qc"]["rows"]
    )
    train_report = run("train --prepared --ordinal --max-iter 2", prepared_dir)
    assert (
        train_report["settings"]["prompt"] == report["settings"]["prompt"]
        and len(train_report["thresholds"]) == 4
    )
    calibration = run("score-sets --level 0.8", f"{output}/predictions")
    assert (calibration["level"], calibration["n_calibration"]) == (
        0.8,
        train_report["val"]["n"],
    )
    by_score = run("score-sets --level 0.5 --by-score", f"{output}/predictions")[
        "by_score"
    ]
    run(
        f"score --model {output}/model --calibration {output}",
        table_path(odd_dir, "new_responses"),
    )
    for row in Table(spark, f"{output}/scores").read().collect():
        assert row.score_set == [
            i
            for i in range(5)
            if row.probabilities[i] >= by_score[i]["threshold"] - 1e-9
        ]
    assert (
        run("train-epochs --prepared --epochs 1", prepared_dir)["n_train"]
        == train_report["n_train"]
    )


def test_screen_reports_number_of_rows_merge_adds(odd_dir, run):
    initial_count = run("merge --name autumn", table_path(odd_dir, "responses"))["rows"]
    outcomes = run("screen", table_path(odd_dir, "new_responses"))
    assert (
        run("merge --name winter", table_path(odd_dir, "new_responses"))["rows"]
        == initial_count + outcomes["new"]
    )


def test_weak_slices_searches_given_attributes(spark, odd_dir, output, run):
    table_args = f"--predictions {table_path(odd_dir, 'predictions')} --students {table_path(odd_dir, 'students')}"
    search_args = "--attributes school_id flag_blank --min-size 2 --causes"
    report = run(
        f"weak-slices {table_args} {search_args}", table_path(odd_dir, "responses")
    )
    slice_names = column(Table(spark, f"{output}/slices").read(), "slice_name")
    assert set(slice_names) == {"flag_blank", "school_id", "flag_blank+school_id"}
    assert len(slice_names) == sum(
        counts["tested"] for counts in report["models"].values()
    )
    cause_flags = column(Table(spark, f"{output}/causes").read(), "is_cause")
    assert (len(cause_flags), sum(cause_flags)) == (len(slice_names), report["causes"])


def test_responses_stay_unmatched_without_predictions(
    spark, output, run, inbox, tmp_path
):
    (tmp_path / "nothing-yet").mkdir()
    run(f"stream match --predictions {tmp_path}/nothing-yet", inbox("responses"))
    assert column(read_matches(spark, output), "prediction_id") == [None] * 240


def test_query_writes_result_table(spark, odd_dir, output, run):
    assert run("query top_counts", odd_dir) == {"rows": 12}
    assert Table(spark, output).read().columns == [
        "column_name",
        "rank_no",
        "value_text",
        "n",
    ]
