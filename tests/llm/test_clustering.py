"""Tests for Walsh-Hadamard nearest-centroid search and k-means clustering. All vectors are synthetic."""

import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from rubric_spark.llm import hadamard
from rubric_spark.llm.clustering import (
    Centroids,
    ClusteringConfig,
    assign_clusters,
    add_cluster_stats,
)
from tests.llm.corpora import get_physical_plan

SMALL_CONFIG = ClusteringConfig(dimensions=8, scale=4, clusters=6, rounds=4, seed=9)
INVALID_VECTORS = [
    None,
    [],
    [0.5] * 7,
    [0.5] * 9,
    *([value] + [0.5] * 7 for value in (None, math.nan, math.inf, -math.inf)),
]


def make_embeddings(spark, rows, **extra_columns):
    ids, vectors = zip(*rows) if rows else ([], [])
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def nearest_centroid(vector, centroids):
    return min(
        (sum((x - c) ** 2 for x, c in zip(vector, point)), i)
        for i, point in enumerate(centroids)
    )[::-1]


def reference_centroids(rows, config):
    def init_sort_key(row):
        return (
            row[0] is None,
            hashlib.sha256(f"{config.seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    vectors = [
        [math.floor(config.scale * x) for x in vector]
        for _, vector in sorted(rows, key=init_sort_key)
    ]
    centroids = vectors[: config.clusters]
    for _ in range(config.rounds):
        labels = [nearest_centroid(vector, centroids)[0] for vector in vectors]
        for cluster_id in set(labels):
            members = [
                vector for vector, label in zip(vectors, labels) if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(axis) // len(members) for axis in zip(*members)
            ]
    return centroids


@pytest.mark.parametrize("size", [1, 2, 8, 64])
def test_transform_is_orthogonal_and_sequency_ordered(size):
    basis = hadamard.transform(np.eye(size, dtype=np.int64)).T
    assert np.array_equal(basis @ basis.T, size * np.eye(size))
    assert np.count_nonzero(np.diff(basis), axis=1).tolist() == list(range(size))


@pytest.mark.parametrize(
    ("size", "largest"), [(1, 3), (4, 1), (64, 1), (64, 300), (64, 2**40)]
)
def test_nearest_centroid_search_matches_brute_force(size, largest):
    rng = np.random.default_rng(size)
    vectors, centroids = (
        rng.integers(-largest, largest + 1, (count, size)) for count in (200, 12)
    )
    centroids = np.concatenate([centroids, centroids[::-1]])
    actual = list(
        zip(*(values.tolist() for values in hadamard.nearest(vectors, centroids)))
    )
    assert actual == [
        nearest_centroid(vector, centroids.tolist()) for vector in vectors.tolist()
    ]


def test_search_prunes_most_centroids_for_well_separated_clusters(monkeypatch):
    rng = np.random.default_rng(1)
    input_sizes = []
    original_squared = hadamard._squared
    centroids = rng.integers(-100, 100, (40, 64))
    vectors = centroids.repeat(10, axis=0) + rng.integers(-9, 10, (400, 64))
    monkeypatch.setattr(
        hadamard,
        "_squared",
        lambda x: input_sizes.append(x.size) or original_squared(x),
    )
    assert (
        hadamard.nearest(vectors, centroids)[0].tolist()
        == np.arange(40).repeat(10).tolist()
    )
    assert sum(input_sizes) < 0.35 * vectors.size * len(centroids)


def test_clusters_match_reference_kmeans_regardless_of_partitioning(spark):
    rng = random.Random(3)
    rows = [
        (i, [rng.choice([-1, 0, 1]) + rng.randint(-4, 4) / 10 for _ in range(8)])
        for i in range(150)
    ]
    rows += (
        [(i, [0.25] * 8) for i in range(150, 260)]
        + rows[:5]
        + [(None, [1.0] * 8), (7, [3e7] + [0.0] * 7)]
    )
    df = make_embeddings(spark, rows + list(enumerate(INVALID_VECTORS, 1000)))
    expected = reference_centroids(rows, SMALL_CONFIG)
    centroids = Centroids.fit(df.repartition(5), SMALL_CONFIG)
    assert (
        centroids.points.tolist()
        == expected
        == Centroids.fit(df.coalesce(1), SMALL_CONFIG).points.tolist()
    )

    assigned_df = assign_clusters(df, centroids)
    assert "Exchange" not in get_physical_plan(assigned_df)
    stats_rows = add_cluster_stats(assigned_df, centroids).collect()
    assert sorted(repr((row.vec_id, row.embedding)) for row in stats_rows) == sorted(
        map(repr, rows)
    )
    for row in stats_rows:
        assert (row.cluster, row.distance) == nearest_centroid(
            [math.floor(4 * x) for x in row.embedding], expected
        )
        cluster_distances = [
            other.distance for other in stats_rows if other.cluster == row.cluster
        ]
        assert (row.cluster_size, row.cluster_inertia) == (
            len(cluster_distances),
            sum(cluster_distances),
        )
        assert row.inertia == sum(other.distance for other in stats_rows)
        assert (
            row.centroid_sha256
            == hashlib.sha256(
                ",".join(map(str, expected[row.cluster])).encode()
            ).hexdigest()
        )


def test_ties_resolve_to_first_centroid_and_empty_clusters_are_retained(spark):
    df = make_embeddings(spark, [(i, [-0.1] * 8) for i in range(3)])
    centroids = Centroids.fit(df, SMALL_CONFIG)
    assert centroids.points.tolist() == [[-1] * 8] * 3
    assert (
        assign_clusters(df, centroids).select("cluster", "distance").collect()
        == [(0, 0)] * 3
    )


def test_overwrites_output_columns_and_preserves_other_columns(spark, output):
    extra_columns = {
        name: ["own"]
        for name in ("_nearest", "lot", "vector", "with.dot", "CLUSTER", "inertia")
    }
    df = make_embeddings(spark, [(1, [0.5] * 8)], **extra_columns)
    Centroids.fit(df, SMALL_CONFIG).save(spark, output)
    centroids = Centroids.load(spark, output)
    row = add_cluster_stats(assign_clusters(df, centroids), centroids).first().asDict()
    assert [name for name, value in row.items() if value == "own"] == list(
        extra_columns
    )[:4]
    assert (row["cluster"], row["inertia"], centroids.config) == (0, 0, SMALL_CONFIG)


@pytest.mark.parametrize("rows", [[], list(enumerate(INVALID_VECTORS))])
def test_returns_no_clusters_without_valid_vectors(spark, rows):
    df = make_embeddings(spark, rows)
    centroids = Centroids.fit(df, SMALL_CONFIG)
    assert centroids.points.shape == (0, 8)
    assert add_cluster_stats(assign_clusters(df, centroids), centroids).collect() == []


@pytest.mark.parametrize(
    "settings", [{"dimensions": 48}, {"clusters": 0}, {"clusters": 10**6}, {"scale": 0}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        ClusteringConfig(**settings)
