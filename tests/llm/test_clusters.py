"""Clusters against plain k-means in Python integers. All vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.clusters import cluster_vectors, loosening, whole_numbers


def plain(vectors, k, rounds):
    centroids = [vectors[i] for i in range(min(k, len(vectors)))]

    def assign():
        result = []
        for x in vectors:
            distances = [sum((a - b) ** 2 for a, b in zip(x, c)) for c in centroids]
            result.append((distances.index(min(distances)), min(distances)))
        return result
    for _ in range(rounds):
        clusters = assign()
        for j in range(len(centroids)):
            members = [x for x, (cluster, _) in zip(vectors, clusters) if cluster == j]
            if members:
                centroids[j] = [sum(column) // len(members) for column in zip(*members)]
    return assign(), centroids


@pytest.mark.parametrize("spread,k,large", [(3, 12, 0), (40, 12, 0), (0.5, 5, 0), (40, 300, 0), (40, 6, 1 << 26)])
def test_equals_plain_k_means(spark, spread, k, large):
    rng = np.random.default_rng(int(spread) + k)
    centres = rng.integers(-100, 100, (8, 6))
    vectors = (centres[rng.integers(0, 8, 250)] + rng.normal(0, spread, (250, 6))).astype(int) + large
    vectors = [*vectors.tolist(), *vectors[:20].tolist()]
    expected, centroids = plain(vectors, k, 5)
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, vector array<int>")
    got = sorted(cluster_vectors(table, k, 5, F.col("vec_id")).collect())
    assert [(r.cluster, r.distance) for r in got] == expected
    assert all(r.centroid == centroids[r.cluster] and r.inertia == sum(d for _, d in expected) for r in got)
    assert all(r.cluster_inertia == sum(d for c, d in expected if c == r.cluster) for r in got)


def test_loosening_is_never_too_small_and_less_than_the_drift():
    rng = np.random.default_rng(2)
    less = 0
    for _ in range(200):
        before = rng.normal(0, 10, (5, 3))
        after = before + rng.normal(0, 3, (5, 3))
        radius = rng.uniform(0, 12, 5)
        most = loosening(before, after, radius)
        for cluster in range(5):
            inside = rng.normal(0, 1, (500, 3))
            inside *= (radius[cluster] * rng.uniform(0, 1, 500) ** 0.2 / np.linalg.norm(inside, axis=1))[:, None]
            x = before[cluster] + inside
            others = [j for j in range(5) if j != cluster]
            nearer = max((np.linalg.norm(x - before[j], axis=1) - np.linalg.norm(x - after[j], axis=1)).max() for j in others)
            assert nearer <= most[cluster] + 1e-9
            less += most[cluster] < 0.99 * max(np.linalg.norm(after[j] - before[j]) for j in others)
    assert less > 300


def test_unusable_vectors_and_empty_tables(spark):
    rows = [(1, [0.5, -0.001]), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("-inf"), 1.0]), (5, None), (6, [1e30, 0.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("vector", whole_numbers(F.col("embedding")))
    usable = table.where("vector is not null")
    assert [(r.vec_id, r.vector) for r in usable.collect()] == [(1, [128, -1])]
    assert [(r.cluster, r.distance) for r in cluster_vectors(usable, 3, 2, F.col("vec_id")).collect()] == [(0, 0)]
    assert cluster_vectors(usable.limit(0), 3, 2, F.col("vec_id")).count() == 0
