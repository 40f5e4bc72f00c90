"""Clusters of vectors, against comparing every vector with every centroid in each round."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxflow.llm.centroids import cluster_vectors, rescan


def plain_clusters(rows: list[tuple[int, list[float]]], clusters: int, rounds: int):
    """Plain k-means in whole numbers; the first vectors by id are the first centroids."""
    rows = sorted(rows)
    values = np.array([[int(np.floor(1024 * x)) for x in v] for _, v in rows], dtype=np.int64)
    centroids = values[:clusters].copy()
    distances = lambda: ((values[:, None] - centroids) ** 2).sum(axis=2)
    for _ in range(rounds):
        of = distances().argmin(axis=1)
        for c in range(len(centroids)):
            if (of == c).any():
                centroids[c] = values[of == c].sum(axis=0) // (of == c).sum()
    found = distances()
    return sorted((i, int(d.argmin()), int(d.min())) for (i, _), d in zip(rows, found)), centroids.tolist()


@pytest.mark.parametrize("n, spread", [(900, 0.05), (300, 3.0), (5, 0.1), (2, 0.1)])
def test_clusters_equal_a_plain_search(spark, n, spread):
    rng = random.Random(n)
    middles = [[rng.uniform(-1, 1) for _ in range(3)] for _ in range(6)]
    rows = [(i, [rng.gauss(m, spread) for m in middles[i % 6]]) for i in range(n)]
    rows += [(i, rows[0][1]) for i in range(n, n + 40)] * (n > 5)  # many copies of one vector
    table = [(i, v, 0) for i, v in rows]
    odd = [(-1, None, 0), (-2, [0.0, float("nan"), 1.0], 0), (-3, [1.0, 2.0], 0), (-4, [1.0, None, 2.0], 0), (-5, [float("inf"), 0.0, 0.0], 0)]
    vectors = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>, cluster int").repartition(3)
    found = cluster_vectors(vectors, lambda i: i, 4, 6, 3)
    members, centroids = plain_clusters(rows, 4, 6)
    assert sorted(map(tuple, found.members.collect())) == members
    assert found.centroids == centroids
    assert found.inertia == [sum(d for _, c, d in members if c == k) for k in range(len(centroids))]


def test_equally_near_centroids_give_the_smaller_number(spark):
    vectors = spark.createDataFrame([(0, [-1.0]), (1, [1.0]), (2, [0.0])], "vec_id long, embedding array<float>")
    assert {r["id"]: r["cluster"] for r in cluster_vectors(vectors, lambda i: i, 2, 0, 1).members.collect()} == {0: 0, 1: 1, 2: 0}


def test_only_vectors_with_expired_gaps_are_looked_at_again():
    values = np.array([[0], [10], [100], [45]])
    centroids = np.array([[0], [100]])
    heaps, change = rescan(values, None, centroids, np.zeros(2))
    assert [sorted(i for _, i in h) for h in heaps] == [[0, 1, 3], [2]] and change.tolist() == [[55, 3], [100, 1]]
    heaps, change = rescan(values, heaps, np.array([[0], [80]]), np.array([20.0, 20.0]))
    assert [sorted(i for _, i in h) for h in heaps] == [[0, 1], [2, 3]] and change.tolist() == [[-45, -1], [45, 1]]
    values[0] = 1_000  # would change clusters if it were looked at, but its gap hasn't expired
    heaps, change = rescan(values, heaps, np.array([[0], [79]]), np.array([21.0, 21.0]))
    assert not change.any() and 0 in [i for _, i in heaps[0]]


def test_empty_and_oversized(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    found = cluster_vectors(none, F.sqrt, 8, 10, 64)
    assert found.members.count() == 0 and found.centroids == []
    huge = spark.createDataFrame([(1, [1e30])], "vec_id long, embedding array<float>")
    with pytest.raises(ValueError, match="can't be clustered exactly"):
        cluster_vectors(huge, lambda i: i, 1, 1, 1)
