"""Tests for reconciling runs with their input and comparing runs by digest. All corruption is simulated."""

import re
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from rubric_spark import MissingColumnsError, PrepareConfig, Table, run_preparation
from rubric_spark.operators.reconcile import (
    ControlTotalsObserver,
    ReconciliationError,
    compute_control_totals_by,
)
from rubric_spark.plans import audit, prepare
from rubric_spark.sources import digests
from rubric_spark.sources.digests import DigestTree, diff_rows, find_differing_nodes
from rubric_spark.sources.readers import union_deliveries, read_table
from rubric_spark.sources.store import read_report
from tests.support import assert_same_rows, column, make_df, physical_plan

BASE_CONFIG = PrepareConfig(tokenizer=None)
DIGEST_CONFIG = replace(BASE_CONFIG, digests=True)


@pytest.fixture(scope="module")
def responses(spark, odd_dir):
    return read_table(spark, odd_dir, "responses")


@pytest.fixture(scope="module")
def stored_run(responses, tmp_path_factory):
    run_dir = str(tmp_path_factory.mktemp("run"))
    run_preparation(responses, run_dir, DIGEST_CONFIG)
    return run_dir


def test_input_control_totals_need_no_extra_scan(spark, output):
    spark.range(50).toDF("ingest_seq").write.parquet(output)
    observer = ControlTotalsObserver(spark.read.parquet(output))
    stored_totals = compute_control_totals_by(
        observer.rows.withColumn("odd", F.col("ingest_seq") % 2), "odd"
    )
    for part_file in Path(output).glob("*.parquet"):
        part_file.write_bytes(b"no longer readable")
    assert observer.reconcile(stored_totals).rows == 50


def test_run_recounts_input_when_task_retries_inflate_observation(
    responses, tmp_path, monkeypatch
):
    observed_metrics = []
    original_get = Observation.get.fget

    def get_inflated_metrics(observation):
        observed_metrics.append(original_get(observation))
        return observed_metrics[-1] | {"rows": 300}

    monkeypatch.setattr(Observation, "get", property(get_inflated_metrics))
    assert (
        run_preparation(responses, str(tmp_path), BASE_CONFIG).report["read"]["rows"]
        == 240
    )
    assert [metrics["rows"] for metrics in observed_metrics] == [240]


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        (
            lambda df: df.orderBy("ingest_seq").offset(1),
            "240 rows were read, but 239 are stored",
        ),
        (
            lambda df: df.withColumn("ingest_seq", F.col("ingest_seq") + 1),
            "other rows are stored",
        ),
    ],
    ids=["lost", "exchanged"],
)
def test_row_loss_fails_reconciliation_and_writes_no_report(
    spark, responses, output, monkeypatch, fault, message
):
    later_duplicates = prepare.later_duplicates
    monkeypatch.setattr(
        prepare, "later_duplicates", lambda df: fault(later_duplicates(df))
    )
    with pytest.raises(ReconciliationError, match=message):
        run_preparation(responses, output, BASE_CONFIG)
    with pytest.raises(FileNotFoundError):
        read_report(spark, output)


def test_rejects_corrupted_or_partially_overwritten_run(spark, stored_run, tmp_path):
    copy_dir = str(tmp_path / "copy")
    shutil.copytree(stored_run, copy_dir, ignore=shutil.ignore_patterns("split=val"))
    with pytest.raises(ReconciliationError, match="240 rows were read"):
        audit.compare_runs(spark, stored_run, copy_dir, str(tmp_path / "out"))
    Table(spark, f"{copy_dir}/duplicates").compact()
    with pytest.raises(ValueError, match="last finished run"):
        audit.verify_run(spark, copy_dir)
    with pytest.raises(MissingColumnsError, match="no_such"):
        audit.compare_runs(
            spark, stored_run, stored_run, str(tmp_path / "out"), ["split", "no_such"]
        )
    assert not (tmp_path / "out").exists()


def test_comparison_with_empty_run_reports_all_rows_removed(
    spark, responses, stored_run, tmp_path
):
    empty_run = run_preparation(
        responses.filter("ingest_seq is null"), str(tmp_path / "b"), DIGEST_CONFIG
    )
    assert empty_run.report["read"]["rows"] == 0
    diff = audit.compare_runs(
        spark, stored_run, str(tmp_path / "b"), str(tmp_path / "out")
    )
    prepared_rows = Table(spark, f"{stored_run}/prepared").read().collect()
    assert_same_rows(
        diff.changes.collect(),
        [(row.response_id, "removed", [], row.split, None) for row in prepared_rows],
    )
    assert [
        diff.report[kind] for kind in ("added", "removed", "changed", "unchanged")
    ] == [0, len(prepared_rows), 0, 0]


def test_diff_reads_only_differing_leaves(spark, tmp_path, monkeypatch):
    base_df = spark.range(4000).selectExpr(
        "string(id) AS id", "'same' AS a", "id AS b", "array('x') AS c", "1 AS tag"
    )
    before = [
        (None, "x", 1, []),
        ("gone", "x", 1, []),
        ("null", None, 1, []),
        ("p", "p", 1, []),
        ("q", "q", 1, []),
    ]
    after = [
        (None, "y", 2, []),
        ("", "x", 1, []),
        ("null", "", 1, [None]),
        ("p", "q", 1, []),
        ("q", "p", 1, []),
    ]

    def build_tree(name, rows, int_type):
        extra_df = make_df(
            spark, "id string, a string, b long, c array<string>", rows
        ).withColumn("tag", F.lit(len(name)))
        df = base_df.union(extra_df).withColumn("b", F.col("b").cast(int_type))
        return DigestTree.build(
            df,
            str(tmp_path / name),
            "id",
            ["c", "a", "b", "absent"],
            ["tag"],
            rows_per_leaf=20,
        )

    old = build_tree("old", before, "int")
    new = build_tree("newer", after, "long")
    expected = [
        (None, "changed", ["a", "b"], 3, 5),
        ("gone", "removed", [], 3, None),
        ("", "added", [], None, 5),
        ("null", "changed", ["a", "c"], 3, 5),
        *((key, "changed", ["a"], 3, 5) for key in "pq"),
    ]
    assert_same_rows(diff_rows(spark, old, new, old.columns).collect(), expected)
    assert set(column(diff_rows(spark, old, new, ["b"]), "id")) == {None, "gone", ""}

    nodes = find_differing_nodes(spark, old, new, old.columns)
    scan_df = old.rows(spark, nodes, old.columns, "old")
    assert old.depth == 2 and 0 < len(nodes) <= len(expected) and scan_df.count() < 200
    assert re.search(
        r"PartitionFilters: \[branch.* IN .*PushedFilters: \[Or.*StringStartsWith",
        physical_plan(scan_df),
    )
    assert find_differing_nodes(spark, old, old, old.columns) == []
    assert "FileScan" not in physical_plan(diff_rows(spark, old, old, old.columns))
    monkeypatch.setattr(digests, "MAX_FOLLOWED", 1)
    assert_same_rows(diff_rows(spark, old, new, old.columns).collect(), expected)


@pytest.mark.parametrize("highest", [7, 2**63 - 1])
def test_second_delivery_is_sequenced_after_first(spark, highest):
    first_df = make_df(
        spark, "ingest_seq long, name string", [(highest, "b"), (-3, "a")]
    )
    second_df = make_df(
        spark,
        "ingest_seq long, name string, flag boolean",
        [(5, "d", True), (-9, "c", False)],
    )
    rows = union_deliveries(first_df, second_df).orderBy("ingest_seq").collect()
    assert [row[1:] for row in rows] == [
        ("a", None),
        ("b", None),
        ("c", False),
        ("d", True),
    ]
    assert len({row.ingest_seq for row in rows}) == 4
