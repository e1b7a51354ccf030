"""Audit stored preparation runs: reconcile a run's output with its input, and diff two runs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rubric_spark import runtime
from rubric_spark.operators.columns import (
    MissingColumnsError,
    missing_columns,
    create_literal_df,
)
from rubric_spark.operators.reconcile import ControlTotals, require_matching_totals
from rubric_spark.plans.prepare import (
    DIGEST_COLUMNS,
    PreparationResult,
    write_row_digests,
    read_preparation,
    tally_destinations,
)
from rubric_spark.sources.digests import DigestTree, diff_rows
from rubric_spark.sources.store import Table, write_report


@dataclass(frozen=True)
class RunComparison:
    """The stored diff, with one row per differing response, and a report of counts by change type."""

    changes: DataFrame
    report: dict[str, Any]


def verify_run(spark: SparkSession, run_path: str) -> DataFrame:
    """Reconcile a stored run and return its row counts by destination: each non-empty split and the duplicates.

    Raises :class:`~rubric_spark.operators.reconcile.ReconciliationError` if a row is missing or stored twice, for
    example after a faulty copy. Rows are checked by ``ingest_seq`` only, and the run's input need not still exist.
    """
    run = read_preparation(spark, run_path)
    rows_read = run.report["read"]["rows"]
    summary_rows = [
        {
            "destination": name,
            "n_rows": totals.rows,
            "rows_read": rows_read,
            "share": totals.rows / rows_read,
        }
        for name, totals in _verify_control_totals(run).items()
    ]
    return create_literal_df(
        spark,
        "destination string, n_rows long, rows_read long, share double",
        summary_rows,
    )


def compare_runs(
    spark: SparkSession,
    old_path: str,
    new_path: str,
    output: str,
    columns: Sequence[str] = DIGEST_COLUMNS,
) -> RunComparison:
    """Verify two stored runs and write every added, removed or changed response to ``changes``.

    Responses are matched by id (null-safe). Only ``columns`` are compared, and a column missing from one run is null
    there. ``old_split`` and ``new_split`` show moves between splits. If both runs were stored with digests, no text is
    read and the cost scales with the number of changes. Otherwise the digests are first built in scratch space.
    """
    runs = [read_preparation(spark, path) for path in (old_path, new_path)]
    if unknown_cols := missing_columns(
        runs[1].prepared, missing_columns(runs[0].prepared, columns)
    ):
        raise MissingColumnsError(unknown_cols)

    def verify_and_get_digests(run: PreparationResult) -> DigestTree:
        _verify_control_totals(run)
        if run.digests and set(columns) <= set(run.digests.columns):
            return run.digests
        return write_row_digests(
            run.prepared, runtime.scratch_path(spark, "digests"), columns
        )

    digest_trees = runtime.run_concurrently(spark, verify_and_get_digests, runs)
    changes_df = Table(spark, f"{output}/changes").replace(
        diff_rows(spark, *digest_trees, columns)
    )
    counts = dict.fromkeys(("added", "removed", "changed"), 0) | dict(
        changes_df.groupBy("change").count().collect()
    )
    counts["unchanged"] = (
        runs[0].report["stages"]["after_qc"]["rows"]
        - counts["removed"]
        - counts["changed"]
    )
    metadata = {
        "old_run_id": runs[0].report["run_id"],
        "new_run_id": runs[1].report["run_id"],
        "columns": [*columns],
    }
    report = {"run_id": runtime.new_run_id(), **metadata, **counts}
    write_report(spark, output, report)
    return RunComparison(changes_df, report)


def _verify_control_totals(run: PreparationResult) -> dict[str, ControlTotals]:
    stored_totals = tally_destinations(run.prepared, run.duplicates)
    require_matching_totals(ControlTotals(**run.report["read"]), stored_totals)
    return stored_totals
