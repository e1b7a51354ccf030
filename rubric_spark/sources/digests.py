"""Merkle-style digest trees for comparing two keyed tables by reading only the parts that differ.

A row's address is the hexadecimal hash of its key, and each address prefix is a node. A node stores, per column, the
sum of the cell hashes in its subtree. The sums are independent of row order and partitioning, and any subset of the
columns can be compared. Row-level hashes are stored sorted by address, so a subtree can be read without a full scan.

Hashes are 64-bit. They detect accidental changes but do not protect against deliberate tampering.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, IntegralType

from rubric_spark import runtime
from rubric_spark.operators.columns import named, require_columns
from rubric_spark.operators.joins import MAX_BROADCAST_ROWS
from rubric_spark.sources.store import Table

ROWS_PER_LEAF = 256
# Traversal stops before a level with more mismatched nodes than this, which bounds collected rows and filter size.
MAX_FOLLOWED = 256
_HEX_DIGITS = "0123456789ABCDEF"
_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class DigestTree:
    """A persisted digest tree: its path, key, hashed ``columns``, passthrough columns (``carries``) and depth."""

    path: str
    key: str
    columns: list[str]
    carries: list[str]
    depth: int

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        path: str,
        key: str,
        columns: Sequence[str],
        carries: Sequence[str] = (),
        rows_per_leaf: int = ROWS_PER_LEAF,
    ) -> DigestTree:
        """Build a table's digest tree in a new directory, shuffling only hashes rather than full rows.

        The table must have one row per key, with null counting as a key. Missing columns are treated as null.
        ``carries`` lists narrow passthrough columns whose values are stored alongside the hashes.
        """
        require_columns(rows, key, *carries)
        spark, columns = rows.sparkSession, sorted(columns)
        address = F.lpad(F.hex(F.xxhash64(*_hash_inputs(rows, key))), 16, "0")
        hashed_df = rows.select(
            F.left(address, F.lit(1)).alias("branch"),
            address.alias("address"),
            F.struct(named(key).alias("value")).alias("key"),
            F.array(
                *(F.xxhash64(address, *_hash_inputs(rows, name)) for name in columns)
            ).alias("cells"),
            *(named(name).alias(f"carried_{name}") for name in carries),
        )
        count = max(rows.count(), 1)
        n_partitions = math.ceil(count / _ROWS_PER_TASK)
        depth = max(math.ceil(math.log(count / rows_per_leaf, 16)), 1)
        # Addresses are uniformly distributed, so range partitioning needs no sampling.
        partition_id = F.shiftright(
            F.conv(F.left("address", F.lit(8)), 16, 10).cast("long") * n_partitions, 32
        ).cast("int")
        sorted_df = hashed_df.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions("branch", "address")
        stored_df = Table(spark, f"{path}/rows", ["branch"]).replace(sorted_df)

        sums = F.array(
            *(
                F.sum(F.col("cells")[i].cast("decimal(38,0)"))
                for i in range(len(columns))
            )
        ).alias("cells")
        nodes = (
            stored_df.groupBy(F.left("address", F.lit(depth)).alias("leaf"))
            .agg(sums)
            .withColumn("level", F.explode(F.lit(list(range(depth + 1)))))
            .groupBy("level", F.left("leaf", "level").alias("address"))
            .agg(sums)
        )
        Table(spark, f"{path}/nodes", ["level"]).replace(
            nodes.sortWithinPartitions("level", "address")
        )
        return cls(path, key, columns, list(carries), depth)

    def nodes(
        self,
        spark: SparkSession,
        level: int,
        below: Sequence[str],
        columns: Sequence[str],
    ) -> DataFrame:
        """Read the ``address`` and column ``digests`` of the nodes at ``level`` in the subtrees rooted at ``below``."""
        nodes = (
            Table(spark, f"{self.path}/nodes")
            .read()
            .filter((F.col("level") == level) & _subtree_filter(below))
        )
        return nodes.select("address", F.array(*self._cells(columns)).alias("digests"))

    def rows(
        self,
        spark: SparkSession,
        below: Sequence[str],
        columns: Sequence[str],
        side: str,
    ) -> DataFrame:
        """Read the rows in the subtrees rooted at ``below``.

        Returns ``address``, ``key``, the cell hashes as ``<side>`` and each passthrough column as ``<side>_<name>``.
        """
        branch_filter = F.col("branch").isin(
            [digit for node in below for digit in node[:1] or _HEX_DIGITS]
        )
        return (
            Table(spark, f"{self.path}/rows")
            .read()
            .filter(branch_filter & _subtree_filter(below))
            .select(
                "address",
                "key",
                F.array(*self._cells(columns)).alias(side),
                *(
                    named(f"carried_{name}").alias(f"{side}_{name}")
                    for name in self.carries
                ),
            )
        )

    def _cells(self, columns: Sequence[str]) -> list[Column]:
        return [F.col("cells")[self.columns.index(name)] for name in columns]


def find_differing_nodes(
    spark: SparkSession, old: DigestTree, new: DigestTree, columns: Sequence[str]
) -> list[str]:
    """Return nodes whose subtrees cover all differences in ``columns``, as deep as ``MAX_FOLLOWED`` allows."""
    frontier = [""]
    for level in range(min(old.depth, new.depth) + 1):
        mismatched = _find_mismatched_nodes(
            spark, old, new, level, frontier, columns
        ).take(MAX_FOLLOWED + 1)
        if len(mismatched) > MAX_FOLLOWED:
            break
        frontier = sorted(node.address for node in mismatched)
        if not frontier:
            break
    return frontier


def diff_rows(
    spark: SparkSession, old: DigestTree, new: DigestTree, columns: Sequence[str]
) -> DataFrame:
    """Return one row per ``added``, ``removed`` or ``changed`` key, with ``changed_columns`` sorted alphabetically.

    Comparisons are null-safe. Each passthrough column is returned as ``old_<name>`` and ``new_<name>``.
    """
    columns, depth = sorted(columns), min(old.depth, new.depth)
    nodes = find_differing_nodes(spark, old, new, columns)
    sides = [
        old.rows(spark, nodes, columns, "old"),
        new.rows(spark, nodes, columns, "new"),
    ]
    if nodes and len(nodes[0]) < depth:
        # Too many leaves differ to list in a filter. A broadcast semi join still prunes equal rows before the shuffle.
        leaves = runtime.materialize(
            _find_mismatched_nodes(spark, old, new, depth, nodes, columns).toDF("leaf"),
            "leaves",
        )
        if leaves.count() <= MAX_BROADCAST_ROWS:
            in_leaf = F.left("address", F.lit(depth)) == F.col("leaf")
            sides = [
                side.join(F.broadcast(leaves), in_leaf, "left_semi") for side in sides
            ]
    joined_df = sides[0].drop("address").join(sides[1].drop("address"), "key", "full")
    old_hashes = F.col("old")
    new_hashes = F.col("new")
    change_type = (
        F.when(old_hashes.isNull(), "added")
        .when(new_hashes.isNull(), "removed")
        .otherwise("changed")
    )
    changed_cols = F.array_compact(
        F.array(
            *(
                F.when(old_hashes[i] != new_hashes[i], name)
                for i, name in enumerate(columns)
            )
        )
    )
    return joined_df.filter(~old_hashes.eqNullSafe(new_hashes)).select(
        F.col("key.value").alias(new.key),
        change_type.alias("change"),
        changed_cols.alias("changed_columns"),
        *map(named, joined_df.drop("key", "old", "new").columns),
    )


def _find_mismatched_nodes(
    spark: SparkSession,
    old: DigestTree,
    new: DigestTree,
    level: int,
    below: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the ``address`` of each node at ``level`` that exists in only one tree or has different digests."""
    nodes = old.nodes(spark, level, below, columns).union(
        new.nodes(spark, level, below, columns)
    )
    compared = nodes.groupBy("address").agg(
        ((F.count("*") < 2) | (F.min("digests") != F.max("digests"))).alias("odd")
    )
    return compared.filter("odd").select("address")


def _hash_inputs(rows: DataFrame, name: str) -> tuple[Column, Column]:
    """Return a column's normalized value and null flag for hashing.

    Spark's hash functions skip nulls, including nested ones, and hash integers of different widths differently.
    """
    if name not in rows.columns:
        return F.lit(None), F.lit(True)
    value = named(name)
    data_type = rows.schema[name].dataType
    if isinstance(data_type, IntegralType):
        value = value.cast("long")
    return (
        value if isinstance(data_type, AtomicType) else F.to_json(value)
    ), value.isNull()


def _subtree_filter(prefixes: Sequence[str]) -> Column:
    """Build an ``address`` prefix predicate that can be pushed down to skip Parquet row groups and pages."""
    if len(prefixes) < 2:
        return F.col("address").startswith(prefixes[0]) if prefixes else F.lit(False)
    return _subtree_filter(prefixes[: len(prefixes) // 2]) | _subtree_filter(
        prefixes[len(prefixes) // 2 :]
    )
