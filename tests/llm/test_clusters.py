"""Clustering with ruled-out distances against a plain loop over all distances."""

import hashlib
import math
import random

import numpy as np

from wattflow.llm import clusters


def expected(vectors):
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(usable, key=lambda row: hashlib.sha256(f"3:{row[0]}".encode()).hexdigest())[:8]
    centres = [point for _, point in start]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda point: min((apart(point, c), n) for n, c in enumerate(centres))
    for _ in range(10):
        groups = [[] for _ in centres]
        for _, point in usable:
            groups[nearest(point)[1]].append(point)
        centres = [[sum(column) // len(group) for column in zip(*group)] if group else centre for group, centre in zip(groups, centres)]
    labelled = [(i, *reversed(nearest(point))) for i, point in usable]
    total = sum(d for _, _, d in labelled)
    inertia = lambda cluster: sum(d for _, c, d in labelled if c == cluster)
    digest = lambda cluster: hashlib.sha256(",".join(map(str, centres[cluster])).encode()).hexdigest()
    return sorted((i, c, d, inertia(c), total, digest(c)) for i, c, d in labelled)


def made_up_vectors(count, seed):
    rng = random.Random(seed)
    middles = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, [rng.gauss(m, 0.2) for m in rng.choice(middles)]) for i in range(count)]
    return [(i, [float(np.float32(x)) for x in v]) for i, v in rows]


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "'clash' as cluster", "1 as point")


def test_equal_to_measuring_every_distance(spark):
    rows = made_up_vectors(300, 1)
    odd = [(1000, None), (1001, []), (1002, [0.5] * 63), (1003, [None] + [0.1] * 63), (1004, [float("nan")] * 64), (1005, [float("inf")] + [0.0] * 63)]
    copies = [(2000 + i, rows[3][1]) for i in range(60)]
    got = clusters.cluster_report(frame(spark, rows + odd + copies)).collect()
    assert sorted(map(tuple, got)) == expected(rows + odd + copies)


def test_ties_and_empty_centroids(spark):
    rows = [(i, [float(i % 3)] * 64) for i in range(40)]
    assert sorted(map(tuple, clusters.cluster_report(frame(spark, rows)).collect())) == expected(rows)


def test_few_or_no_vectors(spark):
    rows = made_up_vectors(3, 2)
    assert sorted(map(tuple, clusters.cluster_report(frame(spark, rows)).collect())) == expected(rows)
    assert clusters.cluster_report(frame(spark, [(1, None)])).collect() == []


def test_bounds_hold_and_rule_out_most_distances():
    rng = np.random.default_rng(0)
    middles = rng.integers(-900, 900, (8, 64))
    points = (middles[rng.integers(0, 8, 2000)] + rng.integers(-60, 60, (2000, 64))).astype(np.int64)
    centroids = clusters.Centroids(middles, middles)
    bounds = centroids.lower_bounds(clusters.pivot_distances(points, middles))
    exact = np.stack([clusters.squared_distances(points, c) for c in middles], 1)
    assert (bounds <= exact).all()
    assert (bounds > exact.min(1)[:, None]).mean() > 0.5
