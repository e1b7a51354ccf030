"""Spark runtime utilities: shared scratch storage, materialization, caching and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import TypeVar
from urllib.parse import unquote

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rubric_spark import files

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 5
# Spark's default minimum split size for a file scan task.
SMALLEST_SCAN_BYTES = 4 * 1024 * 1024
# Allow adaptive query execution (AQE) to resize the partitions of cached plans too.
_ADAPTIVE_CACHE = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def new_run_id() -> str:
    """Generate a unique run id that sorts by start time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"


def estimate_task_slots(spark: SparkSession) -> int:
    """Estimate how many tasks can run concurrently.

    On a cluster, executors may not be allocated yet, so the number of shuffle partitions is used as a lower bound.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores
        if _is_local(spark)
        else max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def _is_local(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process, which is not the case for ``local-cluster``."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def repartition_if_small(rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a small DataFrame across all cores to parallelize expensive text processing.

    A large input already has enough scan tasks and is returned unchanged, without a shuffle. If ``like`` is given, its
    input files determine the size; pass the main source table when ``rows`` is derived from several.
    """
    spark = rows.sparkSession
    num_slots = estimate_task_slots(spark)
    paths = (rows if like is None else like).inputFiles()
    if not 0 < len(paths) < num_slots:
        return rows
    total_bytes = sum(files.get_file_size(spark, unquote(path)) for path in paths)
    return (
        rows.repartition(num_slots)
        if total_bytes < num_slots * SMALLEST_SCAN_BYTES
        else rows
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rubric-spark-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/rubric-spark/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, so it is computed once and survives executor loss."""
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed from their lineage."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    with session_settings(rows.sparkSession, _ADAPTIVE_CACHE):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply ``work`` to each item in a thread pool, so that independent Spark jobs can use otherwise idle task slots."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]
