"""Test sketch estimates against exact counts, and reports on empty tables or tables with missing columns."""

from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from rubric_spark.operators import reports, sketches
from rubric_spark.queries import reporting as queries
from rubric_spark.queries.splitting import split_leakage_audit
from tests.odd_tables import write_table
from tests.support import make_df, read_table_rows


def test_weekly_distinct_estimates_are_within_tolerance(spark, data_dir):
    weekly_values = {}
    for row in read_table_rows(data_dir, "responses"):
        if created_ts := row["created_ts"]:
            for key in queries.ID_COLUMNS:
                values = weekly_values.setdefault(
                    (created_ts.date() - timedelta(created_ts.weekday()), key), []
                )
                values += [] if row[key] is None else [row[key]]
    rows = queries.approx_distinct_keys(spark, data_dir).collect()
    assert {row[:2]: row.n_filled for row in rows} == {
        group: len(values) for group, values in weekly_values.items()
    }
    for row in rows:
        cumulative = [
            values
            for (week, key), values in weekly_values.items()
            if key == row.key_column and week <= row.week_start
        ]
        for estimate, distinct_values in (
            (row.distinct_in_week, set(weekly_values[row[:2]])),
            (row.distinct_so_far, set().union(*cumulative)),
        ):
            assert abs(estimate - len(distinct_values)) <= 0.03 * len(distinct_values)


def test_distinct_estimate_counts_empty_string_and_ignores_null(spark):
    df = make_df(
        spark,
        "created_ts string, key string",
        [("2025-01-05", None), ("2025-01-06", ""), ("2025-01-13", None)],
    )
    estimates = sorted(sketches.estimate_distinct_by_week(df, ["key"]).collect())
    assert [row[2:] for row in estimates] == [(0, 0, 0), (1, 1, 1), (0, 0, 1)]


def assert_frequent_values_found(estimates, exact_counts):
    total = exact_counts.total()
    assert {
        value for value, count in exact_counts.items() if count > 0.001 * total
    } <= set(estimates)
    for value, estimate in estimates.items():
        assert exact_counts[value] >= 0.00075 * total
        assert 0 <= estimate - exact_counts[value] <= 0.00025 * total


def test_frequent_ids_are_found(spark, data_dir):
    rows = queries.approx_top_counts(spark, data_dir).collect()
    for key in queries.ID_COLUMNS:
        estimates = {
            row.value_text: row.estimate for row in rows if row.column_name == key
        }
        assert_frequent_values_found(
            estimates,
            Counter(row[key] for row in read_table_rows(data_dir, "responses")),
        )


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    df = spark.range(400_000).select(
        F.when(id_col % 990 < 30, id_col % 990).otherwise(id_col).alias("key")
    )
    exact_counts = Counter(str(n % 990 if n % 990 < 30 else n) for n in range(400_000))
    estimates_df = sketches.estimate_frequent_values(df, ["key"]).select(
        "value_text", "estimate"
    )
    assert_frequent_values_found(dict(estimates_df.collect()), exact_counts)


def test_most_frequent_breaks_ties_numerically_and_skips_missing_columns(spark):
    df = make_df(spark, "score int", [(10,), (None,), (9,), (-1,)])
    top_values = reports.find_most_frequent_values(df, ["score", "absent"]).collect()
    assert sorted(row[1:3] for row in top_values) == [(1, "-1"), (2, "9"), (3, "10")]
    assert reports.find_most_frequent_values(df, ["absent"]).collect() == []


def test_reports_return_zero_count_rows_for_empty_input(spark, tmp_path):
    write_table(tmp_path, "responses", [])
    input_dir = str(tmp_path)
    assert queries.run_report(spark, input_dir).collect() == [(0, 0, 0, None, None)]
    summary = queries.dataset_summary(spark, input_dir).collect()
    assert set(summary) == {(stage, 0, None, "", "") for stage in reports.STAGES}
    assert [
        row[2:] for row in queries.qc_threshold_sweep(spark, input_dir).collect()
    ] == [(0, 0)] * 12
    assert [row[2:] for row in split_leakage_audit(spark, input_dir).collect()] == [
        (0, 0, 0, 0, None)
    ] * 4
