"""Centroid clustering in whole numbers, with an n-simplex projection that rules out most centroids.

Every vector keeps its distances to a few pivots as the coordinates of an apex above the simplex of the pivots. The
distance between two apexes is never more than that between their vectors, and that to the mirrored apex never less. So
a round needs the pivots' distances of the centroids only, and compares a vector exactly, in whole numbers, with those
centroids that the bounds leave open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspark.llm.storage import stored
from starspark.session import table

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SEED = "3"
#: Components become whole multiples of 1 / SCALE.
SCALE = 1024
#: Greatest size of a whole component, so that squared distances fit in 64 bits.
LARGEST = 1 << 27
#: Room for rounding in the bounds, as a share of the largest distance involved.
SLACK = 1e-6


class Simplex:
    """Apex coordinates from distances to pivots. Pivots that add no dimension are left out."""

    def __init__(self, pivots: np.ndarray):
        self.pivots, rows = pivots[:1], []
        for p in pivots[1:]:
            edge = (p - pivots[0]).astype(float)
            along = self._solve(rows, (self.pivots[1:] - pivots[0]).astype(float) @ edge)
            height = float(edge @ edge) - float(along @ along)
            if height > 1e-6 * max(1.0, float(edge @ edge)):
                rows.append(np.append(along, np.sqrt(height)))
                self.pivots = np.vstack((self.pivots, p))
        self.rows = rows

    @staticmethod
    def _solve(rows: list[np.ndarray], products: np.ndarray) -> np.ndarray:
        """Coordinates in the simplex from inner products with its edges, one edge after the other."""
        out = np.zeros(products.shape)
        for i, row in enumerate(rows):
            out[..., i] = (products[..., i] - out[..., :i] @ row[:i]) / row[i]
        return out

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distances to the pivots."""
        return np.stack([squared(vectors, p) for p in self.pivots], axis=1).astype(float)

    def apexes(self, distances: np.ndarray) -> np.ndarray:
        edges = np.array([float(r @ r) for r in self.rows])
        base = self._solve(self.rows, (distances[:, :1] + edges - distances[:, 1:]) / 2)
        height = np.sqrt(np.maximum(0, distances[:, 0] - (base ** 2).sum(axis=1)))
        return np.column_stack((base, height))


def squared(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    away = vectors - centre
    return np.einsum("ij,ij->i", away, away)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centres: np.ndarray, centre_apexes: np.ndarray) -> tuple:
    """The nearest centre of each vector, ties to the smaller number, and its exact squared distance."""
    base = ((apexes[:, None, :-1] - centre_apexes[:, :-1]) ** 2).sum(axis=2)
    height, other = apexes[:, -1:], centre_apexes[:, -1]
    lower, upper = base + (height - other) ** 2, base + (height + other) ** 2
    room = SLACK * (1 + (apexes ** 2).sum(axis=1, keepdims=True) + (centre_apexes ** 2).sum(axis=1).max())
    open_ = lower <= upper.min(axis=1, keepdims=True) + room
    cluster, distance = np.zeros(len(vectors), np.int64), np.full(len(vectors), np.iinfo(np.int64).max)
    for i, centre in enumerate(centres):
        at = np.flatnonzero(open_[:, i])
        found = squared(vectors[at], centre)
        closer = found < distance[at]
        cluster[at[closer]], distance[at[closer]] = i, found[closer]
    return cluster, distance


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id, x``: components as whole numbers, of the vectors with all ``dimensions`` finite components.

    Vectors with a component beyond 131,072 in size take no part either: their distances don't fit in 64 bits.
    """
    x = F.transform("embedding", lambda c: F.floor(SCALE * c.cast("double")))
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST // SCALE))
    return (vectors.where((F.size("embedding") == dimensions) & usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), x.cast("array<int>").alias("x")))


def matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def assign(points: DataFrame, simplex: Simplex, centres: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` of every point."""
    corners = simplex.apexes(simplex.distances(centres))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cluster, distance = nearest(matrix(b["x"], np.int64), matrix(b["apex"], float), centres, corners)
            yield pa.RecordBatch.from_arrays([b["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    return points.mapInArrow(near, "vec_id long, cluster int, distance long")


def moved(points: DataFrame, simplex: Simplex, centres: np.ndarray) -> np.ndarray:
    """The centres after one round: floors of the exact means of their vectors. Centres without any stay.

    Each task sends one row of sums per cluster.
    """
    corners, width = simplex.apexes(simplex.distances(centres)), centres.shape[1]
    names = ["cluster", "n", *(f"s{i}" for i in range(width))]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centres), width + 1), np.int64)
        for b in batches:
            x = matrix(b["x"], np.int64)
            cluster, _ = nearest(x, matrix(b["apex"], float), centres, corners)
            for i in range(len(centres)):
                mine = x[cluster == i]
                sums[i] += np.append(len(mine), mine.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(centres)), pa.int64()), *map(pa.array, sums.T.copy())], names)

    after = centres.copy()
    totals = points.select("x", "apex").mapInArrow(add, ", ".join(f"{n} long" for n in names)).groupBy("cluster").agg(
        *(F.sum(n).alias(n) for n in names[1:]))
    for cluster, n, *sums in totals.where("n > 0").collect():
        after[cluster] = [s // n for s in sums]
    return after


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: str = SEED,
                    dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every usable vector.

    The first centroids are the vectors whose ids have the smallest hashes; with fewer vectors there are fewer
    centroids. Vectors without an id take part, but start a centroid only where others are too few.
    """
    points = stored(whole_vectors(vectors, dimensions), "whole-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(order.asc_nulls_last(), "x").limit(clusters).collect()
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return vectors.sparkSession.createDataFrame([], result)
    centres = np.array([r.x for r in first], np.int64)
    simplex = Simplex(centres)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            apexes = simplex.apexes(simplex.distances(matrix(b["x"], np.int64)))
            yield pa.RecordBatch.from_arrays([b["vec_id"], b["x"], pa.array(list(apexes), pa.list_(pa.float64()))],
                                             ["vec_id", "x", "apex"])

    points = stored(points.mapInArrow(project, "vec_id long, x array<int>, apex array<double>"), "apexes")
    for _ in range(rounds):
        before, centres = centres, moved(points, simplex, centres)
        if (before == centres).all():  # all further rounds would change nothing either
            break
    placed = stored(assign(points, simplex, centres), "clusters")
    inertia = {r.cluster: r.total for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    of_cluster = [(c, hashlib.sha256(",".join(map(str, centres[c].tolist())).encode()).hexdigest(), inertia[c])
                  for c in inertia]
    pick = lambda kind, at: reduce(lambda rest, r: F.when(F.col("cluster") == r[0], F.lit(r[at])).otherwise(rest),
                                   of_cluster, F.lit(None)).cast(kind)
    return placed.select("vec_id", "cluster", "distance", pick("long", 2).alias("cluster_inertia"),
                         F.lit(sum(inertia.values())).cast("long").alias("inertia"),
                         pick("string", 1).alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding."""
    return cluster_vectors(table(spark, root, "embeddings"))
