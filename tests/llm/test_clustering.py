import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagewright.llm.clustering import (
    ClusterSettings,
    NearestCentroidSearch,
    cluster_vectors,
    compute_pivot_distances,
    quantise_embeddings,
)
from tests.support import assert_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def squared_distance(left, right):
    return sum((a - b) ** 2 for a, b in zip(left, right))


def find_nearest_centroid(vector, centroids):
    distance, cluster = min(
        (squared_distance(vector, c), n) for n, c in enumerate(centroids)
    )
    return cluster, distance


def brute_force(rows, config):
    def sampling_key(row):
        digest = hashlib.sha256(f"{config.seed}:{row[0]}".encode()).hexdigest()
        return row[0] is None, digest, row[1]

    centroids = [
        vector for _, vector in sorted(rows, key=sampling_key)[: config.clusters]
    ]
    for _ in range(config.rounds):
        assignments = [
            find_nearest_centroid(vector, centroids)[0] for _, vector in rows
        ]
        for cluster in set(assignments):
            members = [row[1] for row, n in zip(rows, assignments) if n == cluster]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return centroids, [
        (vec_id, *find_nearest_centroid(vector, centroids)) for vec_id, vector in rows
    ]


def assert_matches_brute_force(corpus, rows, config):
    clustering = cluster_vectors(
        corpus(rows, VECTOR_SCHEMA).selectExpr("*", "0 AS cluster"), config
    )
    centroids, members = brute_force(rows, config)
    assert_rows(clustering.members.drop("n_checked"), *members)
    distances = [
        [d for _, n, d in members if n == cluster] for cluster in range(len(centroids))
    ]
    clusters = [
        (n, c, len(distances[n]), sum(distances[n])) for n, c in enumerate(centroids)
    ]
    assert_rows(clustering.clusters, *clusters)
    return clustering


def test_well_separated_clusters_match_brute_force_with_few_distance_checks(corpus):
    rng = np.random.default_rng(0)
    centres = rng.integers(-1000, 1000, (12, 6))
    points = centres.repeat(50, axis=0) + rng.integers(-30, 30, (600, 6))
    clustering = assert_matches_brute_force(
        corpus, list(enumerate(points.tolist())), ClusterSettings()
    )
    assert clustering.members.agg({"n_checked": "avg"}).first()[0] < 4


def test_handles_ties_duplicates_null_ids_and_empty_clusters(corpus):
    points = np.random.default_rng(1).integers(-1, 2, (200, 2)).tolist()
    rows = [
        *enumerate(points),
        (7, points[7]),
        (7, [-5, 5]),
        (None, [9, -9]),
        (None, [0, 0]),
    ]
    clustering = assert_matches_brute_force(
        corpus, rows, ClusterSettings(rounds=2, seed=5)
    )
    assert clustering.clusters.filter("size = 0").count() > 0


@pytest.mark.parametrize("rows", [[], [(1, [3])], [(1, [3]), (None, [-4]), (1, [2])]])
def test_centroid_count_is_capped_at_vector_count(corpus, rows):
    assert_matches_brute_force(corpus, rows, ClusterSettings(rounds=1))


def test_raises_when_distances_could_overflow(corpus):
    with pytest.raises(Exception, match="use a smaller scale"):
        cluster_vectors(corpus([(1, [2**40]), (2, [0])], VECTOR_SCHEMA))


def test_quantisation_drops_malformed_and_non_finite_embeddings(corpus):
    invalid_embeddings = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
    ]
    rows = [*enumerate(invalid_embeddings), (None, [-0.001, 0.5]), (9, [-0.0, 0.999])]
    embeddings_df = corpus(rows, "vec_id long, embedding array<float>")
    assert_rows(
        quantise_embeddings(embeddings_df, dimensions=2, scale=64),
        (None, [-1, 32]),
        (9, [0, 63]),
    )


@settings(max_examples=300, deadline=None)
@given(
    steps=st.lists(st.integers(-9, 9), min_size=12, max_size=30),
    direction=st.lists(st.integers(-(10**7), 10**7), min_size=1, max_size=4),
)
def test_rounding_preserves_ties_for_collinear_points(steps, direction):
    """The triangle inequality is tight for collinear points, so bounds must never round up."""
    points = np.outer(steps, direction)
    pivots, centroids = points[:4], points[4:10]
    search = NearestCentroidSearch(centroids, pivots)
    pivot_distances = compute_pivot_distances(points, pivots)
    assert (
        search.lower_bounds(pivot_distances)
        <= compute_pivot_distances(points, centroids)
    ).all()
    clusters, distances, _ = search.assign(points, pivot_distances)
    expected = [
        find_nearest_centroid(point, centroids.tolist()) for point in points.tolist()
    ]
    assert list(zip(clusters.tolist(), distances.tolist())) == expected
