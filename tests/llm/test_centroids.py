"""Centroid clusters against a plain version in Python integers, on rows with nulls, ties, repeats and odd numbers. All vectors are made up."""

import hashlib
import math
import random

import numpy as np
import pytest

from auditlake.llm.centroids import cluster_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>, cluster string, v int"


def make_vectors(n, seed=2):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.4) for _ in range(64)] for _ in range(12)]
    rows = [(i, [c + rng.gauss(0, 0.1) for c in rng.choice(centres)]) for i in range(n)]
    rows += [(n + i, [0.25] * 64) for i in range(40)] + [(n + 50, [0.0] * 64), (n + 51, [-0.0] * 64), (n + 52, [90_000.0] + [0.5] * 63)]
    rows += [rows[3], rows[3], (None, rows[4][1]), (None, None), (n + 60, []), (n + 61, [1.0] * 63), (n + 62, [1.0] * 65)]
    rows += [(n + 63, [None] + [1.0] * 63), (n + 64, [math.nan] * 64), (n + 65, [math.inf] + [0.0] * 63), (n + 66, [-math.inf] * 64)]
    rng.shuffle(rows)
    return [(i, v, "x", 1) for i, v in rows]


def plain_clusters(rows, k=8, rounds=10):
    kept = [(i, tuple(math.floor(1024 * float(np.float32(x))) for x in v)) for i, v, *_ in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    draw = lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1])
    at = [v for _, v in sorted(kept, key=draw)[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    choose = lambda v: min((apart(v, c), j) for j, c in enumerate(at))
    for _ in range(rounds):
        groups = [[] for _ in at]
        for _, v in kept:
            groups[choose(v)[1]].append(v)
        at = [tuple(sum(x) // len(g) for x in zip(*g)) if g else c for g, c in zip(groups, at)]
    chosen = [(i, *choose(v)[::-1]) for i, v in kept]
    inertia = [sum(d for _, j, d in chosen if j == c) for c in range(len(at))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in at]
    return sorted(((i, j, d, inertia[j], sum(inertia), digest[j]) for i, j, d in chosen), key=str)


@pytest.mark.parametrize("n", [0, 400])
def test_clusters_equal_a_plain_version(spark, n):
    rows = make_vectors(n)
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_clusters(rows)


def test_few_or_no_vectors(spark):
    rows = make_vectors(3)[:0] + [(1, [0.5] * 64, "x", 1), (2, [0.25] * 64, "x", 1)]
    assert sorted(tuple(r) for r in cluster_vectors(spark.createDataFrame(rows, SCHEMA)).collect()) == plain_clusters(rows)
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("scale", [3, 1000, 1 << 26])
def test_search_equals_comparison_with_every_centroid(scale):
    rng = np.random.default_rng(1)
    points, centroids = rng.integers(-scale, scale, (500, 6)), rng.integers(-scale, scale, (60, 6))
    every = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    label, distance = nearest(points, centroids)
    assert (label == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_too_large_numbers_raise(spark):
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(spark.createDataFrame([(1, [1e30] * 64, "x", 1)], SCHEMA)).collect()
