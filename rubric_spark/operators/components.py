"""Connected components by iterative graph contraction.

Each pass partitions the edges evenly across tasks, and every task contracts each of its local components into a
pseudo-randomly chosen root node. Only the edges between contracted nodes carry over to the next pass. This removes
a constant fraction of the nodes in expectation, so even a long chain needs only a logarithmic number of passes
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.operators.joins import salted_join

# Approximate number of directed edges each task holds in memory, regardless of graph size or node degree.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the distinct undirected edges ``(a, b)`` to its ``component``, a representative node."""
    return _contract_graph(
        edges, edges_per_task, runtime.estimate_task_slots(edges.sparkSession), depth=0
    )


def _contract_graph(
    edges: DataFrame, edges_per_task: int, min_partitions: int, depth: int
) -> DataFrame:
    with runtime.cached(edges):
        num_partitions = max(
            min_partitions, math.ceil(2 * edges.count() / edges_per_task)
        )
        merged_df = _merge_within_partitions(edges, num_partitions, seed=depth)
        if num_partitions == 1:
            return runtime.materialize(
                merged_df.select("node", F.col("root").alias("component")), "components"
            )
        # A node appears at most once per task, so the window partitions are small.
        representative = F.min(F.when(F.col("at_home"), F.col("root"))).over(
            Window.partitionBy("node")
        )
        merged_df = runtime.materialize(
            merged_df.withColumn("merged_into", representative), "contraction"
        )
    endpoint_cols = ("root", "merged_into")
    contracted_edges = merged_df.filter(F.col("root") != F.col("merged_into")).select(
        F.least(*endpoint_cols).alias("a"), F.greatest(*endpoint_cols).alias("b")
    )
    components_df = _contract_graph(
        contracted_edges.distinct(), edges_per_task, 1, depth + 1
    ).withColumnRenamed("node", "merged_into")
    nodes_df = merged_df.filter("at_home").select("node", "merged_into").distinct()
    resolved_df = salted_join(
        nodes_df, components_df, ["merged_into"], "node", "left", sized_by=merged_df
    )
    return resolved_df.select(
        "node", F.coalesce("component", "merged_into").alias("component")
    )


def _merge_within_partitions(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Return the local ``root`` of each node within each partition.

    Range partitioning co-locates a node's outgoing edges, but spreads those of a high-degree node over several
    partitions. ``at_home`` is true in the partitions that hold the node's outgoing edges.
    """
    directed_edges = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.select(F.inline(directed_edges))
        .repartitionByRange(num_partitions, "a", "b")
        .withColumns(
            {
                f"{endpoint}_priority": F.xxhash64(F.lit(seed), endpoint)
                for endpoint in "ab"
            }
        )
        .mapInArrow(
            _merge_nodes, f"node {node_type}, root {node_type}, at_home boolean"
        )
    )


def _merge_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_batches = list(batches)
    if not edge_batches:
        return
    edges = pa.concat_batches(edge_batches)
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[codes] = np.concatenate([edges["a_priority"], edges["b_priority"]])
    priority_order = np.argsort(priority)
    nodes = endpoints.dictionary.take(priority_order)
    src, dst = np.argsort(priority_order)[codes].reshape(2, -1)
    has_out_edges = np.bincount(src, minlength=len(nodes)) > 0
    yield pa.record_batch(
        {
            "node": nodes,
            "root": nodes.take(_find_component_roots(src, dst, len(nodes))),
            "at_home": has_out_edges,
        }
    )


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the lowest node index in each node's component, using vectorized union-find with path compression."""
    root = np.arange(node_count)
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root
