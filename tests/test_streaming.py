"""Tests that streaming jobs match their batch equivalents after a mid-batch failure and restart."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rubric_spark import MissingColumnsError, Table, TokenizerConfig
from rubric_spark.operators import joins
from rubric_spark.plans.checkpoints import train_in_epochs
from rubric_spark.plans.ingest import get_intake_table
from rubric_spark.queries import intake_sql, preparation_sql, streams, streams_sql
from rubric_spark.sources.readers import read_table, table_path
from rubric_spark.sources.schemas import TABLES
from rubric_spark.streaming import intake, matching, monitors, scores
from rubric_spark.streaming.feeds import read_feed, replay
from tests.odd_tables import NESTED_JSON_VALUES, write_table
from tests.support import assert_same_rows, column, physical_plan, run_sql


class Feed:
    """A streaming file source that receives a table's unordered rows in two batches."""

    def __init__(self, spark, data_dir, name, tmp_path):
        self.table = pq.read_table(table_path(data_dir, name))
        self.folder = tmp_path / name
        self.folder.mkdir()
        self.rows = read_feed(spark, str(self.folder), TABLES[name])

    def deliver(self, batch_index):
        midpoint = len(self.table) // 2
        pq.write_table(
            (self.table[:midpoint], self.table[midpoint:])[batch_index],
            self.folder / f"{batch_index}.parquet",
        )


@pytest.fixture
def feed(spark, odd_dir, tmp_path):
    return lambda name: Feed(spark, odd_dir, name, tmp_path)


@pytest.fixture
def run_with_stops(output, stop_before_commit):
    """Return a runner that processes two micro-batches and then replays the second.

    If ``marker`` names a table, the second batch first fails before that table's commit marker is
    written and is retried.
    """

    def run(start_query, *feeds, marker=None):
        for batch_index in (0, 1):
            for source in feeds:
                source.deliver(batch_index)
            if batch_index and marker:
                stop_before_commit(f"{marker}/table_version=2")
                with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                    start_query().awaitTermination()
            start_query().awaitTermination()
        # Delete the commit log entry so Spark treats the already written batch as incomplete and replays it.
        for commit_file in ("1", ".1.crc"):
            Path(output, "checkpoint", "commits", commit_file).unlink()
        start_query().awaitTermination()

    return run


def assert_matches_sql(statement, df, data_dir):
    columns, expected = run_sql(data_dir, statement)
    assert_same_rows(df.select(columns).collect(), expected)


def test_uploads_are_loaded_or_quarantined_exactly_once(
    spark, odd_dir, output, feed, run_with_stops
):
    records = feed("upload_records")
    run_with_stops(
        lambda: intake.ingest_feed(records.rows, output), records, marker="records"
    )
    assert_matches_sql(
        intake_sql.INGEST_JSON_UPLOADS, get_intake_table(spark, output).read(), odd_dir
    )


def test_checkpoint_reset_does_not_skip_or_duplicate_records(
    spark, odd_dir, output, feed
):
    records = feed("upload_records")
    for batch_index in (0, 1):
        records.deliver(batch_index)
        intake.ingest_feed(records.rows, output).awaitTermination()
        Path(output, "checkpoint").rename(
            Path(output, f"retired-checkpoint-{batch_index}")
        )
    assert_matches_sql(
        intake_sql.INGEST_JSON_UPLOADS, get_intake_table(spark, output).read(), odd_dir
    )


def test_streamed_json_values_preserve_raw_text(spark, tmp_path):
    lines = [f'{{"response_text": {value}}}' for value in NESTED_JSON_VALUES]
    records = [
        {"source_file": "f.jsonl", "record_no": i, "raw_record": line}
        for i, line in enumerate(lines)
    ]
    write_table(tmp_path, "upload_records", records)
    loaded_df = streams.stream_ingest_uploads(spark, str(tmp_path))
    assert column(loaded_df.orderBy("record_no"), "response_text") == NESTED_JSON_VALUES


def test_out_of_order_batches_keep_tables_disjoint_even_for_direct_parquet_reads(
    spark, output, feed
):
    responses = feed("responses")
    responses.table = responses.table.sort_by("ingest_seq")
    for batch_index in (1, 0):
        responses.deliver(batch_index)
        intake.dedupe_feed(responses.rows, output).awaitTermination()
    deduped_table, duplicates_table = (
        Table(spark, f"{output}/{name}") for name in ("first_rows", "duplicates")
    )
    deduped_seqs = sorted(column(deduped_table.read(), "ingest_seq"))
    assert (
        sorted(deduped_seqs + column(duplicates_table.read(), "ingest_seq"))
        == responses.table["ingest_seq"].to_pylist()
    )
    deduped_table.compact()
    assert (
        sorted(
            column(spark.read.parquet(*deduped_table.read().inputFiles()), "ingest_seq")
        )
        == deduped_seqs
    )


def test_dedupe_persists_state_and_moves_superseded_rows_to_duplicates(
    spark, odd_dir, output, feed, run_with_stops
):
    responses = feed("responses")
    run_with_stops(
        lambda: intake.dedupe_feed(responses.rows, output),
        responses,
        marker="first_rows",
    )
    assert_matches_sql(
        streams_sql.STREAM_DEDUPE_RESPONSES,
        intake.read_deduplicated(spark, output),
        odd_dir,
    )
    assert_matches_sql(
        preparation_sql.DEDUPE_KEEP_FIRST,
        Table(spark, f"{output}/first_rows").read(),
        odd_dir,
    )
    assert_matches_sql(
        preparation_sql.DEDUPE_REJECTED,
        Table(spark, f"{output}/duplicates").read(),
        odd_dir,
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_rows_update_daily_quality(spark, odd_dir, output, feed, run_with_stops):
    responses = feed("responses")
    run_with_stops(
        lambda: monitors.monitor_quality(responses.rows, output),
        responses,
        marker="daily_quality",
    )
    assert_matches_sql(
        streams_sql.STREAM_QUALITY_BY_DAY,
        monitors.daily_quality(spark, output).read(),
        odd_dir,
    )


def test_late_rows_update_rolling_agreement(
    spark, odd_dir, output, feed, run_with_stops
):
    predictions = feed("predictions")
    run_with_stops(
        lambda: monitors.monitor_agreement(predictions.rows, output),
        predictions,
        marker="rolling_agreement",
    )
    assert_matches_sql(
        streams_sql.STREAM_ROLLING_AGREEMENT,
        monitors.rolling_agreement(spark, output).read(),
        odd_dir,
    )


def test_chunks_are_deduplicated_across_batches(
    spark, odd_dir, output, feed, run_with_stops
):
    chunks = feed("chunk_scores")
    run_with_stops(
        lambda: scores.pool_feed(chunks.rows, output), chunks, marker="pooled"
    )
    assert_matches_sql(
        streams_sql.STREAM_POOL_CHUNK_SCORES,
        scores.read_pooled_scores(spark, output),
        odd_dir,
    )


def test_hot_keys_are_matched_across_large_batches(
    spark, odd_dir, output, feed, run_with_stops, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(matching, "MAX_BROADCAST_IDS", 0)
    responses = feed("responses")
    predictions = feed("predictions")
    run_with_stops(
        lambda: matching.match_feeds(responses.rows, predictions.rows, output),
        responses,
        predictions,
        marker="arrivals",
    )
    assert_matches_sql(
        streams_sql.STREAM_MATCH_PREDICTIONS,
        matching.read_matches(spark, output),
        odd_dir,
    )


def test_matching_reads_each_row_once_and_prunes_period_partitions(
    spark, output, feed, monkeypatch
):
    plans = []
    find_candidates = matching._possible_partners

    def capture_plan(*args):
        candidates_df = find_candidates(*args)
        plans.append(physical_plan(candidates_df))
        return candidates_df

    monkeypatch.setattr(matching, "_possible_partners", capture_plan)
    responses = feed("responses")
    predictions = feed("predictions")
    rows_read = 0
    for batch_index in (0, 1):
        responses.deliver(batch_index)
        predictions.deliver(batch_index)
        query = matching.match_feeds(responses.rows, predictions.rows, output)
        query.awaitTermination()
        rows_read += sum(progress.numInputRows for progress in query.recentProgress)
    assert rows_read == len(responses.table) + len(predictions.table)
    assert len(plans) == 1 and "PartitionFilters: [period#" in plans[0]


def test_prepared_rows_are_appended_exactly_once(
    spark, odd_dir, output, feed, run_with_stops
):
    responses = feed("new_responses")
    run_with_stops(lambda: intake.prepare_feed(responses.rows, output), responses)
    assert_matches_sql(
        "SELECT * FROM new_responses", intake.read_prepared(spark, output), odd_dir
    )


def test_schema_and_config_are_validated_before_stream_starts(output, feed):
    stream_df = feed("new_responses").rows
    with pytest.raises(MissingColumnsError, match="prompt_id"):
        intake.prepare_feed(stream_df.drop("prompt_id"), output)
    with pytest.raises(ValueError, match="longest"):
        intake.prepare_feed(
            stream_df, output, tokenizer=TokenizerConfig(padding="longest")
        )
    assert not Path(output).exists()


@pytest.mark.parametrize("rows_per_file", [240, 30])
def test_replay_yields_equal_batches_from_one_or_many_files(
    spark, odd_dir, tmp_path, output, rows_per_file
):
    path = str(tmp_path / "responses")
    read_table(spark, odd_dir, "responses").write.option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(path)
    stream_df = replay(spark, path, TABLES["responses"], batches=4)
    query = (
        stream_df.writeStream.format("noop")
        .option("checkpointLocation", output)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [60] * 4


def test_streaming_empty_table_returns_no_rows(spark, tmp_path):
    write_table(tmp_path, "responses", [])
    assert streams.stream_quality_by_day(spark, str(tmp_path)).collect() == []
