"""Read directories as streams and start fault-tolerant streaming queries.

Jobs accept a streaming DataFrame from any source. With ``every=None`` a job processes the available data and stops,
which suits scheduled runs; with a trigger interval such as ``"10 minutes"`` it keeps running. No job sets a watermark,
because late rows must not be dropped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rubric_spark import files, runtime
from rubric_spark.sources.readers import read_with_schema
from rubric_spark.sources.store import Load, Table

# For per-id state, which is never evicted and so belongs on disk rather than on the executor heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# For per-day state. Each partition writes a state file per batch, and a few thousand counts need only a few partitions.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

MAX_FILES_PER_BATCH = 10_000
_MIN_ROWS_PER_FILE = 2_000


def read_feed(
    spark: SparkSession,
    path: str,
    declared_schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``, using the declared column types.

    As in a batch read, any existing files determine the columns, so a job fails fast on a missing column.
    """
    is_empty = not spark.read.schema(declared_schema).parquet(path).inputFiles()
    schema = (
        declared_schema
        if is_empty
        else read_with_schema(spark, path, declared_schema).schema
    )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay(
    spark: SparkSession, path: str, declared_schema: StructType, batches: int = 3
) -> DataFrame:
    """Stream a Parquet table in about ``batches`` micro-batches (more if it is very large), e.g. for a backfill.

    A table with enough files is streamed in place. Otherwise it is first split into more files in the shared
    scratch directory.
    """
    df = read_with_schema(spark, path, declared_schema)
    if len(df.inputFiles()) < max(batches, 2):
        rows_per_batch = df.count() / batches
        files_per_batch = (
            min(
                runtime.estimate_task_slots(spark),
                math.ceil(rows_per_batch / _MIN_ROWS_PER_FILE),
            )
            or 1
        )
        path = runtime.scratch_path(spark, "feed")
        df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
        ).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    return read_feed(
        spark,
        path,
        df.schema,
        min(math.ceil(len(df.inputFiles()) / batches), MAX_FILES_PER_BATCH),
    )


def append_to_files(
    df: DataFrame,
    output: str,
    name: str,
    every: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to Parquet files in ``output/name``. Spark's file sink commits each batch exactly once."""
    spark = df.sparkSession
    schema_path = f"{output}/{name}.schema.json"
    if not files.exists(spark, schema_path):
        files.write_json(spark, schema_path, df.schema.jsonValue())
    writer = (
        df.writeStream.format("parquet")
        .option("path", f"{output}/{name}")
        .partitionBy(*partition_by)
    )
    return _start_query(writer, output, every)


def read_appended(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the rows committed by :func:`append_to_files`, preserving the schema even if there are none."""
    schema = StructType.fromJson(files.read_json(spark, f"{output}/{name}.schema.json"))
    return spark.read.schema(schema).parquet(f"{output}/{name}")


def store_batches(
    df: DataFrame,
    write_batch: Callable[[DataFrame, Load], object],
    commit_table: Table,
    output: str,
    every: str | None,
    output_mode: str = "append",
    state_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` on each micro-batch with a load name that is stable if the batch is replayed on restart.

    ``write_batch`` must write its tables under that name, with ``commit_table`` last, so that replays are idempotent.
    ``state_conf`` holds session settings that apply only to this query.
    """

    def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint. Include it because batch ids restart with a new checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        load = Load(f"{query_id}-{batch_id}")
        if commit_table.has_load(load):
            # Spark saves a batch's state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, load)

    # A query copies the session's settings when it starts.
    with runtime.session_settings(df.sparkSession, state_conf or {}):
        return _start_query(
            df.writeStream.outputMode(output_mode).foreachBatch(write_batch_once),
            output,
            every,
        )


def _start_query(
    writer: DataStreamWriter, output: str, every: str | None
) -> StreamingQuery:
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", f"{output}/checkpoint").start()
