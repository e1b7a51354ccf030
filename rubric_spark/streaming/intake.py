"""Streaming ingestion, deduplication and preprocessing of responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rubric_spark import runtime
from rubric_spark.config import PromptConfig, QualityConfig, TokenizerConfig
from rubric_spark.operators.columns import require_columns
from rubric_spark.operators.joins import broadcast_if_small
from rubric_spark.operators.model_input import add_model_text
from rubric_spark.operators.quality import add_quality_flags
from rubric_spark.operators.tokenization import tokenize
from rubric_spark.plans.ingest import append_new_records, get_intake_table
from rubric_spark.sources.store import KeyedTable, Load, Table
from rubric_spark.sources.uploads import (
    JSON_SUFFIX,
    parse_json_uploads,
    filter_by_suffix,
)
from rubric_spark.streaming.feeds import (
    ROCKSDB_STATE_CONF,
    append_to_files,
    read_appended,
    store_batches,
)


def ingest_feed(
    records: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Load JSON Lines records exactly once into the intake table under ``output``, quarantining malformed ones.

    The table itself tracks which records were loaded, so this stream and the batch loader can alternate writing to it.
    """

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        append_new_records(table, parse_json_uploads(batch_df), load)

    table = get_intake_table(records.sparkSession, output)
    return store_batches(
        filter_by_suffix(records, JSON_SUFFIX), write_batch, table, output, every
    )


def prepare_feed(
    responses: DataFrame,
    output: str,
    quality: QualityConfig = QualityConfig(),
    prompt: PromptConfig = PromptConfig(),
    tokenizer: TokenizerConfig = TokenizerConfig(),
    every: str | None = None,
) -> StreamingQuery:
    """Flag, normalize and tokenize each incoming row and append it to ``output/prepared``. The query is stateless."""
    if tokenizer.padding == "longest":
        raise ValueError("A stream has no longest row; pad to max_length or not at all")
    prepared_df = tokenize(
        add_model_text(add_quality_flags(responses, quality), prompt), tokenizer
    )
    return append_to_files(prepared_df, output, "prepared", every)


def read_prepared(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows written so far by :func:`prepare_feed`."""
    return read_appended(spark, output, "prepared")


def dedupe_feed(
    responses: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate by response id, writing the earliest row to ``first_rows`` and the rest to ``duplicates``.

    The state holds two numbers per id and no text, so it can be retained indefinitely. If an earlier row arrives out
    of order, the stored row it supersedes moves to ``duplicates``; only then are stored rows read. After every
    batch, the two tables are disjoint and together contain all rows received.
    """
    require_columns(responses, "response_id", "ingest_seq")
    first_rows_table, duplicates_table = _dedupe_tables(responses.sparkSession, output)
    state_df = responses.groupBy("response_id").agg(
        F.min("ingest_seq").alias("first_seq"), F.count("*").alias("n_seen")
    )

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        incoming_df = batch_df.filter(F.col("ingest_seq").isNotNull()).drop(
            "first_seq", "n_seen"
        )
        earliest_df = (
            batch_df.groupBy("response_id")
            .agg(
                F.min("ingest_seq").alias("ingest_seq"),
                F.min("first_seq").alias("first_seq"),
                (F.max("n_seen") > F.count("ingest_seq")).alias("seen_before"),
            )
            .filter(F.col("ingest_seq") == F.col("first_seq"))
        )
        with runtime.cached(batch_df), runtime.cached(earliest_df):
            duplicates_df = incoming_df.join(
                earliest_df.select("ingest_seq"), "ingest_seq", "left_anti"
            )
            superseded_ids_df = earliest_df.filter("seen_before").select(
                F.col("response_id").alias("overtaken_id")
            )
            if superseded_ids_df.count():
                join_condition = F.col("response_id").eqNullSafe(F.col("overtaken_id"))
                superseded_df = first_rows_table.read().join(
                    broadcast_if_small(superseded_ids_df), join_condition, "left_semi"
                )
                duplicates_df = duplicates_df.unionByName(superseded_df)
            duplicates_table.append(duplicates_df, load)
            first_rows_table.upsert(
                incoming_df.join(
                    earliest_df.select("ingest_seq"), "ingest_seq", "left_semi"
                ),
                load,
            )

    # Each micro-batch contains both its input rows and the updated state for their ids.
    rows_and_state_df = responses.unionByName(state_df, allowMissingColumns=True)
    return store_batches(
        rows_and_state_df,
        write_batch,
        first_rows_table,
        output,
        every,
        "update",
        ROCKSDB_STATE_CONF,
    )


def read_deduplicated(spark: SparkSession, output: str) -> DataFrame:
    """Read the earliest row so far for each id processed by :func:`dedupe_feed`, with its duplicate count."""
    first_rows_table, duplicates_table = _dedupe_tables(spark, output)
    counts_df = (
        duplicates_table.read()
        .groupBy(F.col("response_id").alias("removed_id"))
        .agg(F.count("*").alias("n_removed"))
    )
    join_condition = F.col("response_id").eqNullSafe(F.col("removed_id"))
    joined_df = first_rows_table.read().join(counts_df, join_condition, "left")
    return joined_df.drop("removed_id").fillna({"n_removed": 0})


def _dedupe_tables(spark: SparkSession, output: str) -> tuple[KeyedTable, Table]:
    first_rows_table = KeyedTable(
        spark, f"{output}/first_rows", ["response_id"], ["ingest_seq"], keep="earliest"
    )
    return first_rows_table, Table(spark, f"{output}/duplicates")
