"""Versioned storage for job outputs, using immutable Parquet directories that are never deleted.

Every write goes to a new ``table_version=<n>`` directory and becomes visible only once its commit marker exists.
As a result, a failed job leaves the previous state readable, a rerun cannot duplicate rows, and earlier results
remain available for auditing. Each path supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from rubric_spark import files
from rubric_spark.config import require_choice
from rubric_spark.operators.columns import named, quoted, make_unique_column_name
from rubric_spark.operators.dedupe import keep_earliest, keep_latest

VERSION_COL = "table_version"
COMPACT_AFTER = 16
# At or above this size, a keyed table's base version is deduplicated against later versions without a full shuffle.
LARGE_VERSION_BYTES = 128 << 20
# Avoiding that shuffle requires broadcasting an 8-byte hash per changed row, so the number of rows is capped.
MAX_CHANGED_ROWS = 2_000_000
_COMMIT_MARKER = "_commit.json"
_DEDUPE_STRATEGIES = {"latest": keep_latest, "earliest": keep_earliest}

Check = Callable[[DataFrame], object]


class Versions:
    """The version directories under a path, each holding one write of a table, model or report."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._highest_seen = 0

    def folder(self, version: int) -> str:
        return f"{self.path}/{VERSION_COL}={version}"

    def last_commit(self) -> dict[str, Any] | None:
        """Return the metadata of the latest committed version, or ``None`` if there is none."""
        for version in range(self._last_started(), 0, -1):
            marker_path = f"{self.folder(version)}/{_COMMIT_MARKER}"
            if files.exists(self.spark, marker_path):
                return files.read_json(self.spark, marker_path)
        return None

    def require_commit(self) -> dict[str, Any]:
        commit = self.last_commit()
        if commit is None:
            raise FileNotFoundError(f"Nothing complete is stored at {self.path}")
        return commit

    def exists(self) -> bool:
        return self.last_commit() is not None

    def commit(
        self, metadata: dict[str, Any], write: Callable[[str], None] | None = None
    ) -> None:
        """Call ``write`` on the next version directory, then commit it with a marker containing ``metadata``."""
        version = self._last_started() + 1
        if write:
            write(self.folder(version))
        files.write_json(
            self.spark,
            f"{self.folder(version)}/{_COMMIT_MARKER}",
            {**metadata, "version": version},
        )

    def _last_started(self) -> int:
        """Return the highest version, committed or not. Lists the path once, then only probes for later versions."""
        if not files.exists(self.spark, self.folder(self._highest_seen)):
            names = [
                name
                for name in files.list_names(self.spark, self.path)
                if name.startswith(f"{VERSION_COL}=")
            ]
            self._highest_seen = max(
                (int(name.partition("=")[2]) for name in names), default=0
            )
        while files.exists(self.spark, self.folder(self._highest_seen + 1)):
            self._highest_seen += 1
        return self._highest_seen


@dataclass(frozen=True)
class Load:
    """The idempotency key of a table load. ``fingerprint`` is not needed if the name cannot be reused."""

    name: str
    fingerprint: str | None = None

    @classmethod
    def of(cls, name: str, rows: DataFrame) -> Load:
        """Create a load with a fingerprint of ``rows``, which takes one scan and ignores row and column order."""
        values = [
            named(name).cast("string") if "map<" in dtype else named(name)
            for name, dtype in sorted(rows.dtypes)
        ]
        row_hash = F.xxhash64(*values, *(value.isNull() for value in values))
        count, checksum = rows.agg(
            F.count("*"), F.sum(row_hash.cast("decimal(28,0)"))
        ).first()
        return cls(name, f"{count}:{checksum}")


class Table(Versions):
    """A versioned Parquet table that supports full overwrites and idempotent appends.

    Compaction is size-tiered: when a tier has more than ``compact_after`` versions, they are merged into one. The
    number of live versions and the write amplification therefore grow only logarithmically with the number of loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        compact_after: int = COMPACT_AFTER,
        compression: str | None = None,
    ) -> None:
        super().__init__(spark, path)
        if compact_after < 1:
            raise ValueError("compact_after must be at least 1")
        self.partition_by = list(partition_by)
        self.compact_after = compact_after
        self.compression = compression
        self._one_per: dict[str, Any] | None = None

    def read(self, after: int = 0) -> DataFrame:
        """Read the current rows, optionally only from versions newer than ``after``.

        A keyed table's keys are recorded in the commit metadata, so every reader gets one row per key.
        """
        commit = self.require_commit()
        versions = [version for version in _live_versions(commit) if version > after]
        return (
            self._current_rows(commit, versions) if versions else self.read().limit(0)
        )

    def live_versions(self) -> list[int]:
        """Return the versions that make up the current snapshot, oldest first."""
        return _live_versions(self.require_commit())

    def replace(self, rows: DataFrame, load: Load | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        self._write(rows, self._layout(rows), builds_on=[], tiers=[0], load=load)
        return self.read()

    def has_load(self, load: Load) -> bool:
        """Return whether the load is committed. Raises ``ValueError`` if its name was used for different rows."""
        stored_load = (self.last_commit() or {}).get("load")
        if not stored_load or stored_load["name"] != load.name:
            receipt_path = self._receipt(load.name)
            stored_load = (
                files.read_json(self.spark, receipt_path)
                if files.exists(self.spark, receipt_path)
                else None
            )
        if stored_load and stored_load != asdict(load):
            raise ValueError(
                f"{self.path} already holds a load named {load.name!r} with other rows; use a new name"
            )
        return stored_load is not None

    def append(
        self, rows: DataFrame, load: Load | str, check: Check | None = None
    ) -> None:
        """Append rows unless this load is already committed. New columns are null in existing rows.

        ``check`` validates the written rows before the commit. If it raises, the table is left unchanged.
        """
        load = Load.of(load, rows) if isinstance(load, str) else load
        if self.has_load(load):
            return
        commit = self.last_commit()
        if commit is None:
            self._write(
                rows,
                self._layout(rows),
                builds_on=[],
                tiers=[0],
                load=load,
                check=check,
            )
            return
        schema = _merge_schemas(StructType.fromJson(commit["schema"]), rows.schema)
        layout = commit | {"schema": schema.jsonValue()}
        self._write(
            rows,
            layout,
            builds_on=_live_versions(commit),
            tiers=[*commit["tiers"], 0],
            load=load,
            check=check,
        )
        while (tiers := self.require_commit()["tiers"]).count(
            tiers[-1]
        ) > self.compact_after:
            self._merge_from(tiers.index(tiers[-1]), tiers[-1] + 1)

    def compact(self) -> None:
        """Compact the current rows into a single self-contained version."""
        self._merge_from(0, self.require_commit()["tiers"][0])

    def _merge_from(self, first: int, tier: int) -> None:
        """Compact the live versions from index ``first`` onward into one, dropping superseded rows."""
        commit = self.require_commit()
        versions = _live_versions(commit)
        rows = self._current_rows(commit, versions[first:]).hint(
            "rebalance", *commit["partition_by"]
        )
        self._write(
            rows,
            commit,
            builds_on=versions[:first],
            tiers=[*commit["tiers"][:first], tier],
            load=None,
        )

    def _layout(self, rows: DataFrame) -> dict[str, Any]:
        return {
            "schema": rows.schema.jsonValue(),
            "partition_by": self.partition_by,
            "one_per": self._one_per,
        }

    def _write(
        self,
        rows: DataFrame,
        layout: dict[str, Any],
        builds_on: list[int],
        tiers: list[int],
        load: Load | None,
        check: Check | None = None,
    ) -> None:
        def write_and_validate(version_dir: str) -> None:
            self._save(rows, layout, version_dir)
            if check:
                check(self.spark.read.schema(rows.schema).parquet(version_dir))

        # A commit marker records only its own load, so persist a receipt for that load before superseding the marker.
        previous_load = (self.last_commit() or {}).get("load")
        if previous_load and not files.exists(
            self.spark, self._receipt(previous_load["name"])
        ):
            files.write_json(
                self.spark, self._receipt(previous_load["name"]), previous_load
            )
        metadata = layout | {
            "builds_on": builds_on,
            "tiers": tiers,
            "load": load and asdict(load),
        }
        self.commit(metadata, write_and_validate)

    def _save(self, rows: DataFrame, layout: dict[str, Any], version_dir: str) -> None:
        rows.write.partitionBy(layout["partition_by"]).parquet(
            version_dir, compression=self.compression
        )

    def _scan(self, schema: StructType, versions: list[int]) -> DataFrame:
        schema = StructType([*schema]).add(VERSION_COL, IntegerType())
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, versions)).select(
            *map(quoted, schema.names)
        )

    def _receipt(self, name: str) -> str:
        return f"{self.path}/_loads/{hashlib.sha256(name.encode()).hexdigest()}.json"

    def _current_rows(self, commit: dict[str, Any], versions: list[int]) -> DataFrame:
        rows = self._scan(StructType.fromJson(commit["schema"]), versions)
        if (dedupe_config := commit["one_per"]) and len(versions) > 1:
            rows = self._one_per_key(rows, versions[0], **dedupe_config)
        return rows.drop(VERSION_COL)

    def _one_per_key(
        self,
        rows: DataFrame,
        base_version: int,
        keys: list[str],
        order: list[str],
        keep: str,
    ) -> DataFrame:
        """Deduplicate by key. From a large base version, shuffle only rows whose key may appear in a later version."""
        base = rows.filter(F.col(VERSION_COL) == base_version)
        changes = rows.filter(F.col(VERSION_COL) > base_version)
        is_small = (
            files.get_directory_size(self.spark, self.folder(base_version))
            < LARGE_VERSION_BYTES
        )
        if is_small or changes.count() > MAX_CHANGED_ROWS:
            return _DEDUPE_STRATEGIES[keep](rows, keys, order)
        key_hash = F.xxhash64(*keys)
        hash_col = make_unique_column_name("changed", rows)
        changed_hashes = F.broadcast(changes.select(key_hash.alias(hash_col)))
        join_condition = key_hash == F.col(hash_col)
        candidates = base.join(changed_hashes, join_condition, "left_semi").union(
            changes
        )
        return base.join(changed_hashes, join_condition, "left_anti").union(
            _DEDUPE_STRATEGIES[keep](candidates, keys, order)
        )


class KeyedTable(Table):
    """A table with one current row per key: the ``latest`` or ``earliest`` by ``order`` (load order by default).

    Uses merge-on-read: a load writes only its own rows. Superseded rows are skipped on read and removed by compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str] = (VERSION_COL,),
        keep: str = "latest",
        compact_after: int = COMPACT_AFTER,
    ) -> None:
        super().__init__(spark, path, compact_after=compact_after)
        require_choice("row to keep", keep, _DEDUPE_STRATEGIES)
        self._one_per = {"keys": list(keys), "order": list(order), "keep": keep}

    def upsert(self, rows: DataFrame, load: Load | str) -> None:
        """Insert new keys and update existing ones. ``rows`` must have at most one row per key."""
        self.append(rows, load)


def write_report(spark: SparkSession, output: str, report: dict[str, Any]) -> None:
    """Write a run's settings and counts. Jobs do this last, so a report also marks its run as complete."""
    Versions(spark, f"{output}/report").commit({"report": report})


def read_report(spark: SparkSession, output: str) -> dict[str, Any]:
    """Read the report of the latest completed run in ``output``."""
    return Versions(spark, f"{output}/report").require_commit()["report"]


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    types = {field.name: field.dataType.simpleString() for field in existing}
    for field in incoming:
        if field.name in types and types[field.name] != field.dataType.simpleString():
            raise ValueError(
                f"{field.name} is stored as {types[field.name]}, not {field.dataType.simpleString()}"
            )
    return StructType(
        [*existing, *(field for field in incoming if field.name not in types)]
    )


def _live_versions(commit: dict[str, Any]) -> list[int]:
    return [*commit["builds_on"], commit["version"]]
