"""Exact k-means on integer vectors, using Ptolemy's inequality to prune candidate centroids.

For any two pivots p and q, a vector x and a centroid c,

    d(x, c) * d(p, q) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)|.

The pivots are fixed, so each vector's pivot distances are computed once and stored with it. Each
iteration then derives a lower bound on the vector's distance to every centroid without reading its
components, and computes exact integer distances only for centroids that could be the nearest
(Hetland et al., 2013). The vectors are never shuffled: each task emits a partial sum per centroid.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    concat,
    count,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from stagewright.llm.batches import broadcast_model
from stagewright.sources.scratch import Workspace, materialise

# A bound takes fewer than ten floating-point operations, each with relative error at most 2 ** -53.
_ROUNDING_TOLERANCE = 2.0**-45
# Batches are split so that no matrix in a task has more than this many cells.
_MAX_CELLS_PER_BATCH = 2**16


@dataclass(frozen=True)
class ClusterSettings:
    """K-means settings: cluster count, iteration count, and the seed for the initial centroids.

    The first `pivots` initial centroids are used as pivots. More pivots give tighter bounds at a
    higher cost per bound, but do not change the clustering.
    """

    clusters: int = 16
    rounds: int = 3
    seed: int = 1
    pivots: int = 8


@dataclass(frozen=True)
class ClusteringResult:
    """The result of `cluster_vectors`.

    `members` has one row per input row: `vec_id`, its `cluster`, its squared `distance` to that
    centroid, and `n_checked`, the number of centroids that were not pruned. `clusters` has one row
    per centroid: `cluster`, `centroid`, `size` and `inertia`, the sum of its members' `distance`.
    """

    members: DataFrame
    clusters: DataFrame


def quantise_embeddings(
    embeddings: DataFrame, dimensions: int, scale: int
) -> DataFrame:
    """Return `vec_id` and an integer `vector`, the element-wise floor of `embedding` * `scale`.

    Drops embeddings that are null, have a length other than `dimensions`, or contain a null,
    infinite or NaN component.
    """
    is_valid = (F.size("embedding") == dimensions) & forall(
        "embedding", lambda x: F.abs(x) < math.inf
    )
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_valid).select("vec_id", vector.alias("vector"))


def cluster_vectors(
    vectors: DataFrame, settings: ClusterSettings = ClusterSettings()
) -> ClusteringResult:
    """Run k-means on rows of `vec_id` and `vector`, where vectors are equal-length integer arrays.

    The initial centroids are the vectors with the smallest SHA-256 of `seed:vec_id`, with null ids
    last and ties broken by vector. Each iteration assigns every vector to its nearest centroid (the
    lowest cluster id on a tie) and updates each non-empty cluster's centroid to the floor of its
    mean. A final assignment step follows. With fewer vectors than `clusters`, each vector gets a
    centroid, and empty input produces none. Duplicate rows count separately, and other columns are
    ignored. Components large enough that a squared distance could overflow 64 bits raise an error.

    Only the centroids, whose size is bounded by the settings, are collected to the driver.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "vector")
    sorted_df = vectors.orderBy(_seeded_hash(settings.seed).asc_nulls_last(), "vector")
    centroids = np.array(
        [row.vector for row in sorted_df.take(settings.clusters)], np.int64, ndmin=2
    )
    pivots = centroids[: settings.pivots].copy()

    with Workspace(spark) as workspace:
        points_df = workspace.store(_with_pivot_distances(vectors, pivots))
        for _ in range(settings.rounds):
            for cluster, mean in _compute_centroids(
                points_df, NearestCentroidSearch(centroids, pivots)
            ).collect():
                centroids[cluster] = mean
        members = materialise(
            _assign_clusters(points_df, NearestCentroidSearch(centroids, pivots))
        )

    centroid_rows = [
        (i, centroid) for i, centroid in enumerate(centroids.tolist()) if centroid
    ]
    stats_df = members.groupBy("cluster").agg(
        count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    clusters = spark.createDataFrame(centroid_rows, "cluster int, centroid array<long>")
    return ClusteringResult(
        members, materialise(clusters.join(stats_df, "cluster", "left").fillna(0))
    )


class NearestCentroidSearch:
    """Nearest-centroid search for vectors with precomputed pivot distances."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids = centroids.copy()
        self._to_pivots = compute_pivot_distances(centroids, pivots)
        pair_distances = compute_pivot_distances(pivots, pivots)
        pairs = itertools.combinations(range(len(pivots)), 2)
        self._pairs = [
            (p, q, pair_distances[p, q]) for p, q in pairs if pair_distances[p, q] > 0
        ]

    def lower_bounds(self, pivot_distances: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each vector to each centroid."""
        bounds = np.zeros((len(pivot_distances), len(self.centroids)))
        for p, q, pair_distance in self._pairs:
            p_term = pivot_distances[:, p, None] * (
                self._to_pivots[:, q] / pair_distance
            )
            q_term = pivot_distances[:, q, None] * (
                self._to_pivots[:, p] / pair_distance
            )
            np.maximum(
                bounds,
                np.abs(p_term - q_term) - _ROUNDING_TOLERANCE * (p_term + q_term),
                out=bounds,
            )
        return bounds

    def assign(
        self, vectors: np.ndarray, pivot_distances: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each vector's cluster, its squared distance, and the number of centroids checked.

        The centroid with the smallest lower bound is checked first, to prune many of the others.
        """
        bounds = self.lower_bounds(pivot_distances)
        initial_labels = bounds.argmin(axis=1)
        labels = initial_labels.copy()
        min_sq_dist = _squared_norms(vectors - self.centroids[initial_labels])
        n_checked = np.ones(len(vectors), np.int32)
        for cluster, centroid in enumerate(self.centroids):
            is_candidate = bounds[:, cluster] <= np.sqrt(min_sq_dist) * (
                1 + _ROUNDING_TOLERANCE
            )
            rows = np.flatnonzero(is_candidate & (initial_labels != cluster))
            sq_dist = _squared_norms(vectors[rows] - centroid)
            is_better = (sq_dist < min_sq_dist[rows]) | (
                (sq_dist == min_sq_dist[rows]) & (cluster < labels[rows])
            )
            labels[rows[is_better]], min_sq_dist[rows[is_better]] = (
                cluster,
                sq_dist[is_better],
            )
            n_checked[rows] += 1
        return labels.astype(np.int32), min_sq_dist, n_checked


def compute_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per vector and one column per pivot."""
    return np.sqrt(
        np.stack([_squared_norms(vectors - pivot) for pivot in pivots], axis=1)
    )


def _seeded_hash(seed: int) -> Column:
    return sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    max_component = math.isqrt((2**63 - 1) // max(pivots.shape[1], 1)) // 2

    def append_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, pivots):
            points = _to_matrix(batch["vector"]).astype(np.int64, copy=False)
            if points.max() > max_component or points.min() < -max_component:
                raise ValueError(
                    f"components must lie within ±{max_component}; use a smaller scale"
                )
            yield batch.append_column(
                "to_pivots", _to_list_array(compute_pivot_distances(points, pivots))
            )

    distance_schema = StructType.fromDDL("to_pivots array<double>")
    return vectors.mapInArrow(
        append_distances, StructType([*vectors.schema, *distance_schema])
    )


def _compute_centroids(
    points_df: DataFrame, search: NearestCentroidSearch
) -> DataFrame:
    """Return each non-empty `cluster` with its new centroid, the floor of its members' mean."""
    search_bc = broadcast_model(points_df.sparkSession, search)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(search_bc.value.centroids)
        sizes = np.zeros(len(sums), np.int64)
        for batch in _split_batches(batches, sums):
            points = _to_matrix(batch["vector"])
            labels, _, _ = search_bc.value.assign(
                points, _to_matrix(batch["to_pivots"])
            )
            np.add.at(sums, labels, points)
            np.add.at(sizes, labels, 1)
        non_empty = np.flatnonzero(sizes)
        yield pa.record_batch(
            {
                "cluster": non_empty,
                "size": sizes[non_empty],
                "sums": _to_list_array(sums[non_empty]),
            }
        )

    total = F.sum(col("part").cast("decimal(38, 0)"))
    size = F.sum("size")
    mean = call_function("div", total - pmod(total, size), size)
    return (
        points_df.mapInArrow(
            compute_partial_sums, "cluster long, size long, sums array<long>"
        )
        .select("cluster", "size", posexplode("sums").alias("dimension", "part"))
        .groupBy("cluster", "dimension")
        .agg(mean.alias("mean"))
        .groupBy("cluster")
        .agg(sort_array(collect_list(struct("dimension", "mean")))["mean"])
    )


def _assign_clusters(points_df: DataFrame, search: NearestCentroidSearch) -> DataFrame:
    search_bc = broadcast_model(points_df.sparkSession, search)
    assignment_schema = StructType.fromDDL("cluster int, distance long, n_checked int")
    schema = StructType([points_df.schema["vec_id"], *assignment_schema])

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, search_bc.value.centroids):
            results = search_bc.value.assign(
                _to_matrix(batch["vector"]), _to_matrix(batch["to_pivots"])
            )
            yield pa.record_batch([batch["vec_id"], *results], schema.names)

    return points_df.mapInArrow(assign_batches, schema)


def _split_batches(
    batches: Iterator[pa.RecordBatch], points: np.ndarray
) -> Iterator[pa.RecordBatch]:
    max_rows = max(_MAX_CELLS_PER_BATCH // max(points.shape), 1)
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
