"""Centroid clustering against a plain version in whole numbers."""

import hashlib
import math
import random
from collections import Counter

import numpy as np

from starspark.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, dimensions, clusters=8, rounds=10):
    whole = [(i, [math.floor(1024 * c) for c in v]) for i, v, _ in rows
             if v and len(v) == dimensions and all(c is not None and math.isfinite(c) for c in v)]
    centres = [v for _, v in sorted(whole, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))][:clusters]

    def placed():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres)) for _, v in whole]

    for _ in range(rounds):
        at = placed()
        for k in range(len(centres)):
            if mine := [v for (_, v), (_, c) in zip(whole, at) if c == k]:
                centres[k] = [sum(column) // len(mine) for column in zip(*mine)]
    at, inertia = placed(), Counter()
    for d, k in at:
        inertia[k] += d
    digest = lambda k: hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest()
    return sorted((i, k, d, inertia[k], sum(inertia.values()), digest(k)) for (i, _), (d, k) in zip(whole, at))


def vectors(n, dimensions, seed):
    r = random.Random(seed)
    return [(i, [float(np.float32(r.gauss(i % 5, 1))) for _ in range(dimensions)], None) for i in range(n)]


def test_equals_a_plain_version(spark):
    odd = [(900, None, None), (901, [1.0] * 5, None), (902, [1.0, None] * 4, None), (903, [float("nan")] * 8, None),
           (904, [float("inf")] * 8, None), (905, [0.0] * 8, None), (906, [0.0] * 8, None), (906, [0.0] * 8, None),
           (907, [-100000.0] * 8, None)]
    rows = vectors(200, 8, 1) + odd
    got = clustering.cluster_vectors(spark.createDataFrame(rows, SCHEMA), dimensions=8)
    assert sorted(map(tuple, got.collect())) == plain_clusters(rows, 8)


def test_few_equal_and_no_vectors(spark):
    for rows in (vectors(3, 4, 2), [(i, [1.0, 2.0, 3.0, 4.0], None) for i in range(20)], []):
        got = clustering.cluster_vectors(spark.createDataFrame(rows, SCHEMA), dimensions=4)
        assert sorted(map(tuple, got.collect())) == plain_clusters(rows, 4)


def test_bounds_hold():
    rng = np.random.default_rng(3)
    points = rng.integers(-3000, 3000, (300, 16))
    simplex = clustering.Simplex(points[:6])
    apexes = simplex.apexes(simplex.distances(points))
    true = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    lower = ((apexes[:, None] - apexes[None]) ** 2).sum(axis=2)
    upper = lower + 4 * np.outer(apexes[:, -1], apexes[:, -1])
    assert (lower <= true * 1.000001 + 1).all() and (true <= upper * 1.000001 + 1).all()
