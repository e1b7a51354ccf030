"""K-means clustering of embeddings using exact integer arithmetic, so results are independent of partitioning.

Components are quantized by scaling and flooring. In each iteration, every task assigns its vectors by progressive
search (:mod:`rubric_spark.llm.hadamard`) and emits one partial sum per centroid. Vectors are never shuffled, so
skewed cluster sizes add no cost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rubric_spark import files, runtime
from rubric_spark.functions.scores import is_finite
from rubric_spark.llm.batches import to_struct_array
from rubric_spark.llm.hadamard import nearest
from rubric_spark.operators.columns import (
    named,
    require_columns,
    make_unique_column_name,
)

# Caps the broadcast centroids at 32 MB.
MAX_COMPONENTS = 1 << 22
_MAX_BOUNDS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class ClusteringConfig:
    """K-means settings. ``dimensions`` must be a power of two, and ``scale`` is the quantization factor."""

    dimensions: int = 64
    scale: int = 256
    clusters: int = 40
    rounds: int = 5
    seed: int = 2

    def __post_init__(self) -> None:
        if self.dimensions < 1 or self.dimensions.bit_count() != 1:
            raise ValueError(
                "dimensions must be a power of two; fill shorter vectors with zeros"
            )
        if not 0 < self.clusters * self.dimensions <= MAX_COMPONENTS:
            raise ValueError(
                f"clusters must be between 1 and {MAX_COMPONENTS // self.dimensions}"
            )
        if self.scale < 1 or self.rounds < 0:
            raise ValueError("scale must be at least 1, and rounds at least 0")


@dataclass(frozen=True)
class Centroids:
    """A fitted k-means model. ``points`` holds the scaled centroids, one row per cluster."""

    points: np.ndarray
    config: ClusteringConfig

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        config: ClusteringConfig = ClusteringConfig(),
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> Centroids:
        """Fit k-means, initializing the centroids from the vectors with the smallest SHA-256 of ``<seed>:<id>``.

        Each iteration sets a centroid to the floored mean of its vectors, or leaves it unchanged if it has none.
        Vectors that are null, have the wrong length or contain a null or non-finite component are skipped. Duplicate
        rows are all counted. During initialization, null ids sort last and ties are broken by vector. With fewer
        vectors than clusters there is one centroid per vector, so empty input produces none. Other columns are
        ignored regardless of their names.
        """
        require_columns(df, id_col, vector_col)
        id_hash = F.sha2(
            F.concat(F.lit(f"{config.seed}:"), named(id_col).cast("string")), 256
        )
        valid_df = _filter_valid_vectors(df, vector_col, config).select(
            id_hash.alias("lot"), named(vector_col).alias("vector")
        )
        initial_rows = (
            valid_df.orderBy(F.asc_nulls_last("lot"), "vector")
            .limit(config.clusters)
            .toArrow()
        )
        points = _scale_vectors(initial_rows["vector"].combine_chunks(), config)
        for _ in range(config.rounds if len(points) else 0):
            points, prev_points = (
                _update_centroids(points, valid_df.select("vector"), config),
                points,
            )
            if np.array_equal(points, prev_points):
                break
        return cls(points, config)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the centroids and their config to a new JSON file."""
        files.write_json(
            spark,
            path,
            {"settings": asdict(self.config), "points": self.points.tolist()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Centroids:
        """Load centroids written by :meth:`save`."""
        payload = files.read_json(spark, path)
        config = ClusteringConfig(**payload["settings"])
        return cls(
            np.array(payload["points"], np.int64).reshape(-1, config.dimensions), config
        )

    def digests(self) -> list[str]:
        """Return the SHA-256 of each centroid's comma-separated components."""
        return [
            hashlib.sha256(",".join(map(str, point)).encode()).hexdigest()
            for point in self.points.tolist()
        ]


def assign_clusters(
    df: DataFrame, centroids: Centroids, vector_col: str = "embedding"
) -> DataFrame:
    """Keep rows with a valid vector, and add the nearest centroid's ``cluster`` and squared, scaled ``distance``.

    Ties go to the lowest cluster id. Duplicate rows get identical results, and the output is empty if there are no
    centroids. Existing columns with the same name as an output column are overwritten. Fails if a scaled component
    or a distance overflows 64 bits.
    """
    require_columns(df, vector_col)
    config = centroids.config
    nearest_col = make_unique_column_name("nearest", df)
    bc_centroids = df.sparkSession.sparkContext.broadcast(centroids.points)

    @F.arrow_udf("cluster int, distance long")
    def nearest_centroid(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in _iter_vector_batches(batches, config):
            clusters, distances = nearest(vectors, bc_centroids.value)
            yield to_struct_array(
                cluster=clusters.astype(np.int32), distance=distances.astype(np.int64)
            )

    valid_df = _filter_valid_vectors(df, vector_col, config).filter(
        F.lit(len(centroids.points) > 0)
    )
    assigned_df = valid_df.withColumn(nearest_col, nearest_centroid(named(vector_col)))
    return assigned_df.withColumns(
        {name: F.col(nearest_col)[name] for name in ("cluster", "distance")}
    ).drop(nearest_col)


def add_cluster_stats(assigned_df: DataFrame, centroids: Centroids) -> DataFrame:
    """Add per-cluster statistics to the output of :func:`assign_clusters`.

    Adds ``cluster_size``, ``cluster_inertia`` (sum of distances in the cluster), ``inertia`` (sum over all rows) and
    ``centroid_sha256``. The input is materialized first so that the nearest-centroid search runs only once.
    """
    assigned_df = runtime.materialize(assigned_df, "clusters")
    agg_exprs = F.count("*").alias("cluster_size"), F.sum("distance").alias(
        "cluster_inertia"
    )
    totals = assigned_df.groupBy("cluster").agg(*agg_exprs).toArrow()
    inertia = pa.repeat(
        pa.scalar(sum(totals["cluster_inertia"].to_pylist()), pa.int64()), len(totals)
    )
    digests = pa.array(centroids.digests(), pa.string()).take(totals["cluster"])
    stats = totals.append_column("inertia", inertia).append_column(
        "centroid_sha256", digests
    )
    stat_cols = stats.column_names[1:]
    base_df = assigned_df.drop(*stat_cols)
    joined_df = base_df.join(
        F.broadcast(assigned_df.sparkSession.createDataFrame(stats)), "cluster"
    )
    return joined_df.select(*map(named, base_df.columns), *stat_cols)


def _filter_valid_vectors(
    df: DataFrame, vector_col: str, config: ClusteringConfig
) -> DataFrame:
    def is_finite_component(component: Column) -> Column:
        return is_finite(component.cast("double"))

    return df.filter(
        (F.size(named(vector_col)) == config.dimensions)
        & F.forall(named(vector_col), is_finite_component)
    )


def _scale_vectors(vectors: pa.Array, config: ClusteringConfig) -> np.ndarray:
    scaled = np.floor(vectors.flatten().cast(pa.float64()).to_numpy() * config.scale)
    if np.abs(scaled).max(initial=0) >= 2.0**63:
        raise OverflowError("A component does not fit in 64 bits at this scale")
    return scaled.astype(np.int64).reshape(-1, config.dimensions)


def _iter_vector_batches(
    batches: Iterator[pa.Array], config: ClusteringConfig
) -> Iterator[np.ndarray]:
    """Yield scaled vectors in batches small enough that one distance bound per vector-centroid pair fits in memory."""
    batch_size = max(
        _MAX_BOUNDS_PER_BATCH // max(config.clusters, config.dimensions), 1
    )
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            yield _scale_vectors(batch[start : start + batch_size], config)


def _update_centroids(
    points: np.ndarray, vectors_df: DataFrame, config: ClusteringConfig
) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    bc_centroids = vectors_df.sparkSession.sparkContext.broadcast(points)

    def sum_by_centroid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(bc_centroids.value.shape, object)
        counts = np.zeros(len(bc_centroids.value), np.int64)
        for vectors in _iter_vector_batches(
            (batch["vector"] for batch in batches), config
        ):
            clusters, _ = nearest(vectors, bc_centroids.value)
            batch_sums = np.zeros(
                sums.shape,
                (
                    np.int64
                    if int(np.abs(vectors).max()) * len(vectors) < 2**63
                    else object
                ),
            )
            np.add.at(batch_sums, clusters, vectors.astype(batch_sums.dtype))
            sums += batch_sums.astype(object)
            counts += np.bincount(clusters, minlength=len(counts))
        member_counts = counts.repeat(config.dimensions)
        flat_indices = np.flatnonzero(member_counts)
        totals = pa.array(sums.ravel()[flat_indices].tolist(), pa.decimal128(38))
        yield pa.record_batch(
            {
                "cell": flat_indices,
                "total": totals,
                "members": member_counts[flat_indices],
            }
        )

    partial_sums_df = vectors_df.mapInArrow(
        sum_by_centroid, "cell long, total decimal(38), members long"
    )
    totals_df = partial_sums_df.groupBy("cell").agg(
        F.sum("total").alias("total"), F.sum("members").alias("members")
    )
    flat_indices, means = (
        totals_df.selectExpr("cell", "(total - pmod(total, members)) div members")
        .toArrow()
        .columns
    )
    bc_centroids.destroy()
    updated_points = points.copy()
    updated_points.flat[flat_indices.to_numpy()] = means.to_numpy()
    return updated_points
