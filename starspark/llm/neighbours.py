"""Approximate nearest neighbours by largest inner product, with stable projections and a kd-tree.

Vectors get one more component that gives them all the same length; the largest inner product is then the smallest
distance. A Gaussian projection to a few dimensions keeps distances on average: a projected squared distance over the true
one follows a chi-square distribution. Neighbours are taken in the order of their projected distance and verified on
the vectors themselves, until the test says that a nearer one still to come is unlikely.

The upper levels of the tree are fitted on a sample and divide the vectors into cells, each searched by one task through
its own lower levels. A query starts in its own cell; what it finds there rules out most far cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspark.llm.storage import stored
from starspark.session import table

#: Projected dimensions; even, for the closed form of the chi-square distribution.
DIMENSIONS = 8
#: Chance that a true neighbour is found before the search stops.
CONFIDENCE = 0.98
#: Vectors the upper levels are fitted on, and vectors in a cell, leaf and chunk of queries, about.
SAMPLE, CELL_ROWS, LEAF_ROWS, QUERY_ROWS = 100_000, 16_384, 64, 4_096
#: Pairs of a query and a cell that a task looks at together, at most.
OPEN_CELLS = 1 << 18


def chi_square(x: np.ndarray) -> np.ndarray:
    """Distribution function with ``DIMENSIONS`` degrees of freedom."""
    half = np.minimum(x, 1e4) / 2
    return 1 - np.exp(-half) * sum(half ** i / math.factorial(i) for i in range(DIMENSIONS // 2))


@dataclass
class Cells:
    """The projection and the upper levels of the tree: node i splits ``axis[i]`` at ``at[i]`` into 2i and 2i + 1."""
    projection: np.ndarray
    length: float
    axis: np.ndarray
    at: np.ndarray

    def project(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.length ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.c_[vectors, rest] @ self.projection

    def project_queries(self, vectors: np.ndarray) -> np.ndarray:
        scale = self.length / np.linalg.norm(vectors, axis=1, keepdims=True)
        return (vectors * scale) @ self.projection[:-1]

    def cell(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        for _ in range(int(math.log2(len(self.axis)))):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] > self.at[node])
        return node

    def open_cells(self, points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of queries and the cells where their test doesn't hold yet; far branches are skipped."""
        row, node, gaps = np.arange(len(points)), np.ones(len(points), np.int64), np.zeros(points.shape)
        for _ in range(int(math.log2(len(self.axis)))):
            axis, at = self.axis[node], np.arange(len(node))
            beyond = points[row, axis] - self.at[node]
            far = gaps.copy()
            far[at, axis] = np.maximum(far[at, axis], np.abs(beyond))
            node = np.concatenate((2 * node + (beyond > 0), 2 * node + (beyond <= 0)))
            row, gaps = np.concatenate((row, row)), np.concatenate((gaps, far))
            near = chi_square((gaps ** 2).sum(axis=1) / bounds[row]) < CONFIDENCE
            row, node, gaps = row[near], node[near], gaps[near]
        return row, node


def fit_cells(sample: np.ndarray, length: float, rows: int, seed: int = 3) -> Cells:
    levels = max(0, math.ceil(math.log2(max(1, rows) / CELL_ROWS)))
    projection = np.random.default_rng(seed).standard_normal((sample.shape[1] + 1, DIMENSIONS))
    cells = Cells(projection, length, np.zeros(1 << levels, np.int64), np.zeros(1 << levels))
    groups = {1: cells.project(sample)}
    for node in range(1, 1 << levels):
        points = groups.pop(node)
        axis = int(np.argmax(np.ptp(points, axis=0))) if len(points) else 0
        at = float(np.median(points[:, axis])) if len(points) else 0.0
        cells.axis[node], cells.at[node] = axis, at
        groups[2 * node], groups[2 * node + 1] = points[points[:, axis] <= at], points[points[:, axis] > at]
    return cells


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree over ``points``, split at medians of the widest axis."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= LEAF_ROWS:
            done.append(rows)
        else:
            axis, half = int(np.argmax(np.ptp(points[rows], axis=0))), len(rows) // 2
            order = rows[np.argpartition(points[rows, axis], half)]
            open_ += [order[:half], order[half:]]
    return done


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


RESULT = pa.schema([("query", pa.int64()), ("node", pa.int64()), ("score", pa.float64()), ("bound", pa.float64())])


def searching(cells, k: int):
    """Search one cell for its queries: the ``k`` nearest each, no farther than the query's ``bound``."""
    def search(queries: pa.Table, points: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(points):
            vectors, wanted = matrix(points["embedding"]), matrix(queries["embedding"])
            projected, at = cells.value.project(vectors), cells.value.project_queries(wanted)
            parts = leaves(projected)
            low, high = (np.array([f(projected[rows], axis=0) for rows in parts]) for f in (np.min, np.max))
            rows = np.concatenate(parts)
            ends = np.cumsum([len(p) for p in parts])
            starts = ends - [len(p) for p in parts]
            vectors, nodes = vectors[rows], np.asarray(points["node"])[rows]
            for query, vector, place, bound in zip(queries["node"].to_pylist(), wanted, at,
                                                   queries["bound"].to_pylist()):
                gaps = (np.maximum(np.maximum(low - place, place - high), 0) ** 2).sum(axis=1)
                best = nearest(vector, bound, gaps, starts, ends, vectors, k, cells.value.length)
                found.append((np.full(len(best[0]), query), nodes[best[0]], best[1], best[2]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 4
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RESULT)], schema=RESULT)
    return search


def nearest(query, bound, gaps, starts, ends, vectors, k, length):
    """Verify leaves in the order of projected distance, ever more at once, until the chi-square test holds."""
    order, scale = np.argsort(gaps), 2 * length / np.linalg.norm(query)
    rows, scores, done, step = np.zeros(0, np.int64), np.zeros(0), 0, 4
    while done < len(order) and chi_square(gaps[order[done]] / max(bound, 1e-12)) < CONFIDENCE:
        new = np.concatenate([np.arange(starts[i], ends[i]) for i in order[done:done + step]])
        rows, scores = np.concatenate((rows, new)), np.concatenate((scores, vectors[new] @ query))
        if len(rows) > k:
            kept = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[kept], scores[kept]
        if len(rows) >= k:
            bound = min(bound, 2 * length ** 2 - scale * scores.min())
        done, step = done + step, 2 * step
    return rows, scores, np.full(len(rows), bound)


def distinct_vectors(vectors: DataFrame, every: int) -> DataFrame:
    """``node`` (the smallest id), ``embedding`` and ``asked`` of each different vector that takes part.

    Vectors that are NULL, all zero or hold a NULL or non-finite component take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")
    return usable.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.max(F.col("vec_id") % every == 0).alias("asked"))


def search_nodes(nodes: DataFrame, k: int) -> DataFrame:
    """``query, node, score``: for each asked vector the ``k`` vectors of largest inner product found, itself included."""
    rows, length = nodes.agg(F.count("*"), F.max(F.sqrt(F.aggregate(
        "embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)))).first()
    if not rows:
        return nodes.sparkSession.createDataFrame([], "query long, node long, score double")
    sample = nodes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("embedding").toArrow()
    cells = nodes.sparkSession.sparkContext.broadcast(fit_cells(matrix(sample["embedding"]), length * (1 + 1e-9), rows))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = matrix(batch["embedding"])
                home = cells.value.cell(cells.value.project_queries(vectors))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cells.value.cell(cells.value.project(vectors))), pa.array(home)],
                    [*batch.schema.names, "cell", "home"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The other cells where a query's test doesn't hold yet."""
        step = max(1, OPEN_CELLS // len(cells.value.axis))
        for whole in batches:
            for batch in (whole.slice(start, step) for start in range(0, len(whole), step)):
                bounds = np.maximum(np.asarray(batch["bound"].fill_null(np.inf)), 1e-12)
                at, cell = cells.value.open_cells(cells.value.project_queries(matrix(batch["embedding"])), bounds)
                other = cell != np.asarray(batch["home"])[at]
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(at[other])).columns, pa.array(cell[other])],
                                                 [*batch.schema.names, "cell"])

    kind = nodes.schema["embedding"].dataType.simpleString()
    placed = stored(nodes.mapInArrow(place, f"embedding {kind}, node long, asked boolean, cell long, home long"),
                    "cells")

    def found(queries: DataFrame) -> DataFrame:
        """Search the cells of ``queries``. Only a cell with many of them is sent to several tasks."""
        chunks = stored(queries.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("chunks")), "cell-queries")
        asked = queries.join(chunks, "cell").select("cell", "node", "embedding", "bound",
                                                    F.pmod(F.xxhash64("node"), "chunks").alias("chunk"))
        points = placed.join(chunks, "cell").select(
            *(F.col(c).alias(c) for c in ("cell", "node", "embedding")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"))
        return stored(asked.groupBy("cell", "chunk").cogroup(points.groupBy("cell", "chunk")).applyInArrow(
            searching(cells, k), "query long, node long, score double, bound double"), "neighbours")

    queries = placed.where("asked").select("node", "embedding", "home")
    near = found(queries.withColumns({"cell": F.col("home"), "bound": F.lit(float("inf"))}))
    bounds = near.groupBy(F.col("query").alias("node")).agg(F.min("bound").alias("bound"))
    far = found(queries.join(bounds, "node", "left").select("node", "embedding", "home", "bound").mapInArrow(
        spread, f"node long, embedding {kind}, home long, bound double, cell long")
        .withColumn("bound", F.coalesce("bound", F.lit(float("inf")))))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    return (near.unionByName(far).select("query", "node", "score").withColumn("_rank", F.row_number().over(best))
            .where(F.col("_rank") <= k).drop("_rank"))


def nearest_neighbours(vectors: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """For each vector whose ``vec_id`` is divisible by ``every``, the ``k`` others of largest inner product.

    ``query_id, rank, vec_id, score``; ties go to the smaller id. Equal vectors are searched and found as one and then
    listed by id, so many copies of one cost no more. Fewer than ``k`` others give fewer rows. Vectors of different
    length have no inner product, so each length is searched by itself.
    """
    nodes = stored(distinct_vectors(vectors, every), "vectors")
    size = F.size("embedding")
    lengths = [r.n for r in nodes.select(size.alias("n")).distinct().collect()]
    found = reduce(DataFrame.unionByName, (search_nodes(nodes.where(size == n), k + 1) for n in lengths or [0]))
    members = vectors.select("vec_id", "embedding").join(nodes.select("node", "embedding"), "embedding").drop("embedding")
    first = Window.partitionBy("node").orderBy("vec_id")
    listed = members.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1).select("node", "vec_id")
    asked = members.where(F.col("vec_id") % every == 0).select(F.col("node").alias("query"),
                                                               F.col("vec_id").alias("query_id"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    lists = found.join(listed, "node").withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1)
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(lists, "query").where("query_id != vec_id").withColumn("rank", F.row_number().over(ranks))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return nearest_neighbours(table(spark, root, "embeddings"))
