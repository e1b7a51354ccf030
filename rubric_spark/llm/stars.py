"""Connected components using only DataFrame operations, by alternating large-star and small-star steps.

Each step connects a node's larger (or smaller) neighbours to the minimum node in its neighbourhood. The edge count never
grows, and the graph converges to one star per component in a polylogarithmic number of steps, even on a long chain
(Kiveris et al., "Connected components in MapReduce and beyond", 2014).
"""

from __future__ import annotations

import math
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.operators.joins import salted_join

_ROWS_PER_PARTITION = 200_000


def find_star_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``, the smallest node connected to it.

    Self-loops and edges with a null endpoint are ignored.
    """
    a, b = F.col("a"), F.col("b")
    directed_edges = edges.filter(a != b).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")
    )
    with runtime.cached(directed_edges.distinct()) as pointers:
        n_partitions = estimate_partition_count(pointers, pointers.count())
        pointers = runtime.materialize(pointers.coalesce(n_partitions), "stars")
    steps = cycle([_small_star, _large_star])
    while not _has_converged(pointers):
        pointers = runtime.materialize(
            next(steps)(pointers).distinct().coalesce(n_partitions), "stars"
        )
    roots = pointers.select(F.col("parent").alias("node"), "parent").distinct()
    return runtime.materialize(
        pointers.union(roots).toDF("node", "component").coalesce(n_partitions),
        "components",
    )


def estimate_partition_count(df: DataFrame, n_rows: int) -> int:
    """Return the maximum useful partition count for ``n_rows`` narrow rows, often a tiny fraction of a job's data."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / _ROWS_PER_PARTITION),
    )


def _find_min_parents(pointers: DataFrame) -> DataFrame:
    return pointers.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(pointers: DataFrame) -> DataFrame:
    """Redirect each pointer to its parent's minimum parent, if there is one."""
    grandparents = _find_min_parents(pointers).withColumnRenamed("node", "parent")
    joined = salted_join(pointers, grandparents, ["parent"], "node", "left")
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(pointers: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and point its other parents at that minimum."""
    joined = salted_join(pointers, _find_min_parents(pointers), ["node"], "parent")
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("lowest").alias("parent"))


def _has_converged(pointers: DataFrame) -> bool:
    """Return whether every node with a parent has no other incoming or outgoing pointer."""
    endpoints = pointers.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("pointers")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("pointers") > 1)).isEmpty()
