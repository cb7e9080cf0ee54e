"""Clustering by subvector dictionaries against plain whole-number k-means on vectors made up for the test."""

from __future__ import annotations

import hashlib
import math
import random

from shoplens.llm import centroid_clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string, centroid int"


def direct(rows, clusters, rounds, dimensions, scale=64):
    """{vec_id: (cluster, distance)} and the centroids, in Python's unbounded integers."""
    kept = [
        (i, [math.floor(scale * x) for x in v]) for i, v, *_ in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


def test_clusters_equal_plain_k_means(spark):
    rng = random.Random(5)
    step = [k / 32 for k in range(-20, 20)]  # many ties
    rows = [(i, [rng.choice(step) + rng.choice([0, 2]) for _ in range(5)], "c", 1) for i in range(400)]
    rows += [(900 + i, rows[0][1], "c", 1) for i in range(300)] + rows[5:9]  # one vector many times, rows repeated
    odd = [None, [], [1.0] * 4, [1.0] * 6, [None] * 5, [float("nan")] + [0.0] * 4, [float("-inf")] * 5]
    rows += [(2000 + i, v, None, None) for i, v in enumerate(odd)] + [(3000, [0.0] * 5, None, None)]
    got = centroid_clustering.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(6), clusters=7, dimensions=5).collect()
    want, centroids = direct(rows, 7, 3, 5)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want
    for r in got:
        assert r.centroid == centroids[r.cluster]
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, r.centroid)).encode()).hexdigest()
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.inertia == sum(d for *_, d in want)


def test_few_huge_or_no_vectors(spark):
    rows = [(1, [3e38, -3e38], None, None), (2, [1.0, 2.0], None, None)]
    got = centroid_clustering.cluster_vectors(spark.createDataFrame(rows, SCHEMA), dimensions=2).collect()
    assert sorted(r.distance for r in got) == [0, 0] and len({r.cluster for r in got}) == 2
    assert centroid_clustering.cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
