"""Approximate nearest neighbours through low-dimensional projections in a kd-tree."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.common import saved
from lotwise.llm.vectors import matrix, spaces, unit, usable_vectors

NEIGHBOURS = 5
# Projected dimensions; even, so that the chi-square distribution has a closed form.
DIMENSIONS = 8
# Odds that a nearer neighbour shows up before the search for it stops.
CONFIDENCE = 0.98
# Vectors from which the tree takes its cuts; vectors in a leaf and in a block of one.
SAMPLE = 20_000
LEAF = 2_000
BLOCK = 4_000
# Queries that meet a block at once.
QUERIES = 1_000


def chi_square_bound(odds: float, dimensions: int) -> float:
    """The value that a chi-square variable of even ``dimensions`` stays below with ``odds``."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        half = (low + high) / 4  # half of the middle
        below = 1 - math.exp(-half) * sum(half ** i / math.factorial(i)
                                          for i in range(dimensions // 2))
        low, high = (2 * half, high) if below < odds else (low, 2 * half)
    return high


class KdTree:
    """Boxes that tile the projected space, cut at medians of a sample."""

    def __init__(self, points: np.ndarray, leaf: int):
        infinite = np.full(points.shape[1], np.inf)
        self._cuts: list[tuple[int, float, int, int]] = []  # (axis, cut, below, above); ~leaf
        boxes: list[np.ndarray] = []

        def grow(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> int:
            spread = points.max(0) - points.min(0) if len(points) else np.zeros(1)
            axis = int(spread.argmax())
            if len(points) <= leaf or not spread[axis]:
                boxes.append(np.stack([low, high]))
                return ~(len(boxes) - 1)
            cut = float(np.median(points[:, axis]))
            above = points[:, axis] >= cut
            if above.all():  # more than half share the least value
                cut = float(points[points[:, axis] > cut, axis].min())
                above = points[:, axis] >= cut
            node = len(self._cuts)
            self._cuts.append((axis, cut, 0, 0))
            upper, lower = high.copy(), low.copy()
            upper[axis] = lower[axis] = cut
            self._cuts[node] = (axis, cut, grow(points[~above], low, upper),
                                grow(points[above], lower, high))
            return node

        self._root = grow(points, -infinite, infinite)
        self.boxes = np.array(boxes)

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point."""
        out = np.zeros(len(points), np.int32)
        todo = [(self._root, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                out[rows] = ~node
            elif len(rows):
                axis, cut, below, above = self._cuts[node]
                up = points[rows, axis] >= cut
                todo += [(below, rows[~up]), (above, rows[up])]
        return out

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from a point to each leaf's box."""
        low, high = self.boxes[:, 0], self.boxes[:, 1]
        return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(1)


def _verify(left: DataFrame, right: DataFrame, k: int) -> DataFrame:
    """The ``k`` best (query_id, vec_id, score) of each meeting of queries and a block."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, block in zip(batch["queries"], batch["block"]):
                queries, block = queries.values, block.values
                a, b = matrix(queries.field("embedding")), matrix(block.field("embedding"))
                asked, ids = (x.to_numpy() for x in (queries.field("query_id"),
                                                     block.field("vec_id")))
                # Rounded, so that copies tie and the smaller id wins.
                close = np.round(unit(a) @ unit(b).T, 12)
                close[asked[:, None] == ids[None, :]] = -np.inf
                order = np.argsort(ids)
                best = order[np.argsort(-close[:, order], axis=1, kind="stable")[:, :k]]
                row = np.repeat(np.arange(len(asked)), best.shape[1])
                best = best.ravel()
                own = close[row, best] > -np.inf
                row, best = row[own], best[own]
                lengths = [np.sqrt((x * x).sum(1)) for x in (a, b)]
                score = (a[row] * b[best]).sum(1) / (lengths[0][row] * lengths[1][best])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked[row]), pa.array(ids[best]), pa.array(score)],
                    ["query_id", "vec_id", "score"])

    return left.join(right, "leaf").select("queries", "block").mapInArrow(
        verify, "query_id long, vec_id long, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = NEIGHBOURS,
                       confidence: float = CONFIDENCE, seed: int = 3) -> DataFrame:
    """The ``k`` vectors of largest cosine for each query, found approximately.

    ``embeddings`` and ``queries`` have ``vec_id`` (unique) and ``embedding``;
    a query is never its own neighbour. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, ties to the smaller id; fewer rows where there are
    fewer vectors. Vectors without a direction take no part. Vectors of
    each length are searched apart from the others.

    All vectors, scaled to length 1, are projected onto a few random normal
    directions, which keep distances up to a chi-square factor, and dealt to the
    leaves of a kd-tree whose cuts come from a sample of ``SAMPLE`` vectors.
    A query first meets the vectors of its own leaf. The k-th best of these then
    tells how far from the query's projection a nearer vector can lie with odds
    ``confidence``; every leaf within that distance is searched too, nothing
    further. Leaves of any size are cut into blocks, and queries meet blocks in
    bounded batches.
    """
    none = embeddings.sparkSession.createDataFrame(
        [], "query_id long, rank int, vec_id long, score double")
    vectors = saved(usable_vectors(embeddings), "vectors")
    return reduce(DataFrame.unionByName, [_nearest_in(space, queries, k, confidence, seed)
                                          for space in spaces(vectors)] or [none])


def _nearest_in(vectors: DataFrame, queries: DataFrame, k: int, confidence: float,
                seed: int) -> DataFrame:
    """``nearest_neighbours`` among vectors of one length."""
    count = vectors.count()
    fitted = matrix(pa.array([r.embedding for r in vectors.sample(
        min(1.0, SAMPLE / max(count, 1)), seed).select("embedding").collect()],
        pa.list_(pa.float64())))
    if not len(fitted):
        fitted = matrix(pa.array([r.embedding for r in vectors.limit(SAMPLE).collect()],
                                 pa.list_(pa.float64())))
    axes = np.random.default_rng(seed).standard_normal((fitted.shape[1], DIMENSIONS))
    tree = KdTree(unit(fitted) @ axes, max(8, LEAF * len(fitted) // count))
    bound = chi_square_bound(confidence, DIMENSIONS)

    @F.pandas_udf("int")
    def leaf_of(vector):
        return _series(tree.leaves(unit(np.stack(vector)) @ axes))

    @F.pandas_udf("array<int>")
    def further_leaves(vector, kth):
        points, kth = unit(np.stack(vector)) @ axes, kth.fillna(-1).to_numpy()
        homes = tree.leaves(points)
        # Unit vectors of cosine c are sqrt(2 - 2 c) apart.
        return _series([np.setdiff1d(np.flatnonzero(tree.distances(p) <= bound * (2 - 2 * c))
                                     if c > -1 else np.arange(len(tree.boxes)), [home])
                        for p, c, home in zip(points, kth, homes)])

    dealt = saved(vectors.withColumn("leaf", leaf_of("embedding")), "leaves")
    blocks = dealt.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    packed = saved(dealt.join(F.broadcast(blocks), "leaf")
                   .groupBy("leaf", F.pmod(F.xxhash64("vec_id"), "blocks").alias("part"))
                   .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("block"))
                   .drop("part"), "blocks")
    asked = saved(dealt.join(queries.select(F.col("vec_id").cast("long")).distinct(), "vec_id")
                  .withColumnRenamed("vec_id", "query_id"), "queries")
    batches = -(-asked.count() // QUERIES) or 1

    def batched(visits: DataFrame) -> DataFrame:
        return (visits.groupBy("leaf", F.pmod(F.xxhash64("query_id"), F.lit(batches)).alias("part"))
                .agg(F.collect_list(F.struct("query_id", "embedding")).alias("queries"))
                .drop("part"))

    near = saved(_best(_verify(batched(asked), packed, k), k), "near")
    kth = near.where(F.col("rank") == k).select("query_id", F.col("score").alias("kth"))
    visits = asked.join(kth, "query_id", "left").select(
        "query_id", "embedding", F.explode(further_leaves("embedding", "kth")).alias("leaf"))
    found = near.drop("rank").unionByName(_verify(batched(visits), packed, k))
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def _series(values):
    import pandas as pd

    return pd.Series(list(values))
