"""A bucketed key index for checking new rows against a growing table without shuffling the stored rows.

Keys are stored using Spark's hash bucketing, so only the lookup keys are shuffled, to the tasks that scan each
bucket. Small lookups use bucket pruning to read only the buckets they need.

The index refreshes automatically. It picks up new table versions before each lookup, so a job that fails between two
writes cannot leave it stale, and it is built lazily on first use.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rubric_spark import files
from rubric_spark.operators.columns import named, require_columns
from rubric_spark.sources.store import VERSION_COL, Load, Table

KEYS_PER_BUCKET = 4_000_000
# The largest power of two that Spark accepts by default.
MAX_BUCKETS = 1 << 16
# Up to this many keys are inlined in an IN predicate, which lets Spark prune other buckets and most row groups.
MAX_LISTED_KEYS = 1_000
# Up to this many keys per task use a shuffled hash join, which avoids sorting the stored keys.
MAX_HASHED_KEYS = 500_000
INDEX_KEY_COL = "index_key"


class KeyIndex:
    """An index on a table's unique ``key`` that also stores the ``include`` columns. Null is a valid key.

    The index is stored in the table's directory and, like the table, supports only one writer at a time.
    """

    def __init__(
        self,
        table: Table,
        key: str,
        include: Sequence[str] = (),
        keys_per_bucket: int = KEYS_PER_BUCKET,
    ) -> None:
        self.table = table
        self.key = key
        self.include = list(include)
        self.keys_per_bucket = keys_per_bucket
        self.entries = _IndexTable(
            table.spark, f"{table.path}/_indexes/{'-'.join([key, *include])}"
        )

    def look_up(self, rows: DataFrame, out_col: str = "stored") -> DataFrame:
        """Add a struct of the ``include`` columns from the stored row with the same key, or null if there is no match.

        ``rows`` must have at most one row per key. It is evaluated more than once, so caching it is recommended.
        """
        require_columns(rows, self.key)
        count = rows.count()
        self.refresh(room_for=count)
        lookup_df = rows.withColumn(INDEX_KEY_COL, self._entry())
        index_df = self.entries.read()
        if count <= MAX_LISTED_KEYS:
            matches = index_df.filter(
                F.col(INDEX_KEY_COL).isin(
                    [key for (key,) in lookup_df.select(INDEX_KEY_COL).collect()]
                )
            )
        else:
            join_hint = (
                "shuffle_hash"
                if count <= MAX_HASHED_KEYS * self.entries.require_commit()["buckets"]
                else "merge"
            )
            matches = index_df.join(
                lookup_df.select(INDEX_KEY_COL).hint(join_hint),
                INDEX_KEY_COL,
                "left_semi",
            )
        payload = F.struct(*map(named, self.include or [INDEX_KEY_COL])).alias(out_col)
        return lookup_df.join(
            matches.select(INDEX_KEY_COL, payload).hint("merge"), INDEX_KEY_COL, "left"
        ).drop(INDEX_KEY_COL)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table, or all rows if the table does not exist yet.

        ``rows`` must have at most one row per key.
        """
        if not self.table.exists():
            return rows
        return (
            self.look_up(rows, "_stored")
            .filter(F.col("_stored").isNull())
            .drop("_stored")
        )

    def refresh(self, room_for: int = 0) -> None:
        """Incrementally index new table versions and reserve bucket capacity for ``room_for`` additional keys.

        When the buckets are full, their count grows by a factor of at least four, so keys are rarely rewritten.
        """
        latest_version = self.table.require_commit()["version"]
        state = self.entries.last_commit() or {"covers": 0, "n_keys": 0, "buckets": 0}
        live_versions = self.table.live_versions()
        is_valid = live_versions[0] <= state["covers"]
        new_entries = self.table.read(after=state["covers"]).select(
            self._entry().alias(INDEX_KEY_COL), *map(named, self.include)
        )
        if is_valid and state["covers"] not in live_versions:
            # Compaction has merged indexed and unindexed versions, so exclude keys that are already indexed.
            new_entries = new_entries.join(
                self.entries.read().hint("merge"), INDEX_KEY_COL, "left_anti"
            )
        n_keys = state["n_keys"] * is_valid + new_entries.count()
        required_buckets = min(
            (n_keys + room_for) // self.keys_per_bucket + 1, MAX_BUCKETS
        )
        self.entries.facts = {
            "covers": latest_version,
            "n_keys": n_keys,
            "buckets": state["buckets"],
        }
        if required_buckets > state["buckets"] or not is_valid:
            self.entries.facts["buckets"] = min(
                4 << (required_buckets - 1).bit_length(), MAX_BUCKETS
            )
            self.entries.replace(
                self.entries.read().union(new_entries) if is_valid else new_entries
            )
        elif latest_version > state["covers"]:
            self.entries.append(new_entries, Load(f"version {latest_version}"))

    def _entry(self) -> Column:
        """Encode the key as a non-null string, because a null-safe join cannot use bucketing."""
        return F.coalesce(
            F.concat(F.lit("="), named(self.key).cast("string")), F.lit("")
        )


class _IndexTable(Table):
    """A table whose versions are bucketed and sorted by ``index_key``. Each commit records the current ``facts``."""

    facts: dict[str, int]

    def commit(self, metadata: dict[str, Any], write: Any = None) -> None:
        super().commit(metadata | self.facts, write)

    def _save(self, rows: DataFrame, layout: dict[str, Any], version_dir: str) -> None:
        n_buckets = self.facts["buckets"]
        writer = (
            rows.repartition(n_buckets, INDEX_KEY_COL)
            .write.bucketBy(n_buckets, INDEX_KEY_COL)
            .sortBy(INDEX_KEY_COL)
        )
        with _temp_table_name(self.spark) as name:
            writer.saveAsTable(
                name, "parquet", path=files.qualify_path(self.spark, version_dir)
            )

    def _scan(self, schema: StructType, versions: list[int]) -> DataFrame:
        storage_ddl = f"USING parquet CLUSTERED BY ({INDEX_KEY_COL}) INTO {self.require_commit()['buckets']} BUCKETS"
        # Use one table over all versions so each task reads its bucket from all of them. A union would lose bucketing.
        path_glob = f"{files.qualify_path(self.spark, self.path)}/{VERSION_COL}={{{','.join(map(str, versions))}}}"
        with _temp_table_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) {storage_ddl} LOCATION :folders",
                {"folders": path_glob},
            )
            return self.spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Spark tracks bucketing only in its catalog. Dropping an external table keeps its files.
    """
    name = f"rubric_spark_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
