"""Incremental loads must be idempotent and safe to retry after an interruption."""

import hashlib
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rubric_spark import MissingColumnsError, Table
from rubric_spark.plans import deliveries
from rubric_spark.plans.ingest import ingest
from rubric_spark.queries import intake as queries
from rubric_spark.queries.intake_sql import MERGE_NEW_RESPONSES, UPSERT_PUBLISHED_SCORES
from rubric_spark.sources.readers import read_table
from rubric_spark.sources.uploads import parse_json_uploads
from tests.support import assert_same_rows, run_sql, read_table_rows


def test_repeated_ingest_appends_only_new_records(spark, odd_dir, output):
    parsed_df = parse_json_uploads(read_table(spark, odd_dir, "upload_records"))
    ingest(parsed_df.filter("record_no <= 5"), output, "first")
    ingest(parsed_df, output, "second")
    stored_rows = ingest(parsed_df, output, "third").collect()
    assert_same_rows(
        stored_rows,
        [
            (*row, "first" if row.record_no <= 5 else "second")
            for row in parsed_df.collect()
        ],
    )


def test_merge_is_idempotent_and_recovers_from_failed_commit(
    spark, odd_dir, output, stop_before_commit
):
    first_df, second_df = (
        read_table(spark, odd_dir, name) for name in queries.DELIVERIES
    )
    deliveries.merge_delivery(first_df, "responses", output)
    with pytest.raises(MissingColumnsError, match="prompt_id"):
        deliveries.merge_delivery(second_df.drop("prompt_id"), "new_responses", output)
    stop_before_commit("responses/table_version=2")
    with pytest.raises(RuntimeError):
        deliveries.merge_delivery(second_df, "new_responses", output)
    for _ in range(2):
        merged_df = deliveries.merge_delivery(second_df, "new_responses", output)
    with pytest.raises(ValueError, match="other rows"):
        deliveries.merge_delivery(second_df, "responses", output)

    columns, expected = run_sql(odd_dir, MERGE_NEW_RESPONSES)
    assert_same_rows(merged_df.select(columns).collect(), expected)
    stored_rows = (
        merged_df.collect() + Table(spark, f"{output}/duplicates").read().collect()
    )
    source_keys = [
        (name, row["ingest_seq"])
        for name in queries.DELIVERIES
        for row in read_table_rows(odd_dir, name)
    ]
    assert sorted((row.delivery, row.ingest_seq) for row in stored_rows) == sorted(
        source_keys
    )


def test_merge_does_not_read_indexed_files(spark, odd_dir, output):
    first_df, second_df = (
        read_table(spark, odd_dir, name) for name in queries.DELIVERIES
    )
    deliveries.merge_delivery(first_df, "responses", output)
    new_rows = (
        deliveries.screen_delivery(second_df, output)
        .filter("outcome = 'new'")
        .select("ingest_seq")
        .collect()
    )
    for part_file in Path(output).glob("responses/table_version=1/*.parquet"):
        part_file.write_bytes(b"made unreadable for the test")
    deliveries.merge_delivery(second_df, "new_responses", output)
    assert_same_rows(
        Table(spark, f"{output}/responses")
        .read(after=1)
        .select("ingest_seq")
        .collect(),
        new_rows,
    )


def test_publish_scores_is_idempotent_and_order_independent(
    spark, odd_dir, output, stop_before_commit
):
    predictions_df = read_table(spark, odd_dir, "predictions")

    def publish_batch(batch_id):
        return deliveries.publish_scores(
            predictions_df.filter(F.floor(F.col("prediction_id") / 500) == batch_id),
            str(batch_id),
            output,
        )

    publish_batch(2)
    stop_before_commit("scores/table_version=2")
    with pytest.raises(RuntimeError):
        publish_batch(0)
    for batch_id in (0, 1, 0):
        published_df = publish_batch(batch_id)
    with pytest.raises(ValueError, match="other rows"):
        deliveries.publish_scores(predictions_df, "1", output)
    _, expected = run_sql(odd_dir, UPSERT_PUBLISHED_SCORES)
    assert_same_rows(published_df.collect(), expected)
    assert_same_rows(
        Table(spark, f"{output}/set_aside").read().collect(),
        predictions_df.filter("response_id IS NULL OR y_pred IS NULL").collect(),
    )

    scores_table = deliveries.get_published_scores_table(spark, output)
    scores_table.compact()
    assert_same_rows(
        spark.read.parquet(
            scores_table.folder(scores_table.last_commit()["version"])
        ).collect(),
        expected,
    )


def test_existing_students_keep_split_assignment(spark, odd_dir, output):
    responses_df = read_table(spark, odd_dir, "responses")
    initial_splits = deliveries.extend_split_table(
        responses_df, "autumn", output
    ).collect()
    assert_same_rows(
        deliveries.extend_split_table(responses_df, "autumn resent", output).collect(),
        initial_splits,
    )


def test_run_settings_are_stored_by_run_id(spark, odd_dir, output):
    lineage_df = deliveries.record_lineage(
        {"autumn": read_table(spark, odd_dir, "responses")}, output
    )
    (run_id,) = {row.run_id for row in lineage_df.collect()}
    assert json.loads(Path(output, "runs", f"{run_id}.json").read_text())[
        "deliveries"
    ] == ["autumn"]


def test_documents_are_loaded_in_file_order(spark, data_dir):
    documents = enumerate(read_table_rows(data_dir, "documents"), 1)
    expected = [
        (seq, str(row["doc_id"]), row["source"], row["text"]) for seq, row in documents
    ]
    assert_same_rows(queries.load_responses(spark, data_dir).collect(), expected)
