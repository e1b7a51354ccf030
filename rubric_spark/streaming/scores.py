"""Streaming jobs that score responses and pool chunk scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rubric_spark.config import QualityConfig
from rubric_spark.functions.scores import pool
from rubric_spark.operators.columns import require_columns
from rubric_spark.operators.quality import add_quality_flags
from rubric_spark.operators.review import add_route
from rubric_spark.plans.score import load_model
from rubric_spark.sources.store import KeyedTable, Table
from rubric_spark.streaming.feeds import ROCKSDB_STATE_CONF, store_batches

# Each response's state is split into blocks of this many chunks, so that no state entry can grow without bound.
CHUNKS_PER_BLOCK = 1024


def score_feed(
    model_path: str,
    responses: DataFrame,
    output: str,
    min_confidence: float = 0.5,
    quality: QualityConfig = QualityConfig(),
    every: str | None = None,
) -> StreamingQuery:
    """Score incoming rows with any saved model and append them to ``output/scored``, partitioned by route.

    Micro-batches use the batch scoring code, so the scores are identical, even for models that pool over a response's
    windows or features. Scores include ``model_name`` and ``model_id``, and the query may restart with another model.
    """
    require_columns(responses, "ingest_seq", "response_id")
    spark = responses.sparkSession
    flagged_df = add_quality_flags(responses, quality)
    model = load_model(spark, model_path)
    table = _scored_table(spark, output)

    def score_and_route(batch_df: DataFrame) -> DataFrame:
        scored_df = model.score(batch_df, ["ingest_seq", "response_id", "needs_review"])
        annotated_df = scored_df.withColumns(
            {"model_name": F.lit(model.name), "model_id": F.lit(model.model_id)}
        )
        return add_route(annotated_df, min_confidence)

    if not table.exists():
        table.replace(
            score_and_route(spark.createDataFrame([], flagged_df.schema).limit(0))
        )
    return store_batches(
        flagged_df,
        lambda batch_df, load: table.append(score_and_route(batch_df), load),
        table,
        output,
        every,
    )


def read_scored(spark: SparkSession, output: str) -> DataFrame:
    """Read the scores written so far by :func:`score_feed`, across both routes."""
    return _scored_table(spark, output).read()


def _scored_table(spark: SparkSession, output: str) -> Table:
    return Table(spark, f"{output}/scored", ["route"])


def pool_feed(
    chunk_scores: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each response's pooled score, handling late, duplicate and out-of-order chunk scores.

    The state is the set of chunks received, so duplicate rows have no effect. Each batch upserts only the
    responses it affects.
    """
    require_columns(chunk_scores, "response_id", "chunk_index", "score")
    blocks_df = chunk_scores.groupBy(
        "response_id", F.floor(F.col("chunk_index") / CHUNKS_PER_BLOCK).alias("block")
    ).agg(F.collect_set(F.struct("chunk_index", "score")).alias("chunks"))
    chunk_indexes = F.col("chunks.chunk_index")
    scores = F.col("chunks.score")
    pooled_df = blocks_df.withColumn("chunks", F.sort_array("chunks")).select(
        "response_id",
        "block",
        F.size("chunks").alias("n_received"),
        F.size(F.array_compact(scores)).alias("n_scored"),
        pool(scores, "mean").alias("mean_score"),
        pool(scores, "max").alias("max_score"),
        F.array_max(chunk_indexes).cast("long").alias("last_index"),
    )
    table = _pooled_blocks_table(chunk_scores.sparkSession, output)
    return store_batches(
        pooled_df, table.upsert, table, output, every, "update", ROCKSDB_STATE_CONF
    )


def read_pooled_scores(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per response processed by :func:`pool_feed`. ``has_gap`` flags a missing earlier chunk."""
    n_nonnegative_chunks = F.sum(
        F.when(F.col("block") >= 0, F.col("n_received")).otherwise(0)
    )
    return (
        _pooled_blocks_table(spark, output)
        .read()
        .groupBy("response_id")
        .agg(
            F.sum("n_received").alias("n_received"),
            F.sum("n_scored").alias("n_scored"),
            F.try_divide(
                F.sum(F.col("mean_score") * F.col("n_scored")), F.sum("n_scored")
            ).alias("mean_score"),
            F.max("max_score").alias("max_score"),
            (n_nonnegative_chunks <= F.max("last_index")).alias("has_gap"),
        )
    )


def _pooled_blocks_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/pooled", ["response_id", "block"])
