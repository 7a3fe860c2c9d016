"""Near-duplicate vectors by refining a neighbour graph (NN-descent)."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.common import as_small_side, chunk_pairs, saved
from lotwise.llm.components import components
from lotwise.llm.vectors import matrix, spaces, unit, usable_vectors

THRESHOLD = 0.95
# Neighbours in each of a vector's two lists.
LIST = 8
# Vectors in a part of a random partition, and partitions dealt anew in each further turn.
PART = 256
AGAIN = 4
# Vectors that meet at once around a common neighbour, and in a chunk of a component.
MEETING = 64
CHUNK = 1_000
# Odds that a pair right at the threshold is found.
RECALL = 0.995


def _reached(linked: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Least root that each vector reaches over the links of a symmetric matrix."""
    while True:
        least = np.where(linked, roots[None, :], np.iinfo(np.int64).max).min(1)
        if (least >= roots).all():
            return roots
        roots = np.minimum(roots, least)


def _meetings(groups: DataFrame, best: int, threshold: float) -> DataFrame:
    """What vectors find when they meet: (vec_id, other, score).

    Each finds its ``best`` nearest others in its own component and as many
    outside it. Rows without a score are pairs of roots that links connect, so
    no link between two that met is lost, however full the lists are.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for members in batch["members"]:
                members = members.values
                ids, roots = (members.field(x).to_numpy() for x in ("vec_id", "root"))
                rows = unit(matrix(members.field("embedding")))
                close = rows @ rows.T
                close[ids[:, None] == ids[None, :]] = -2
                linked, joined = close >= threshold, roots
                if linked.any():
                    joined = _reached(linked | (roots[:, None] == roots[None, :]), roots)
                    moved = joined != roots
                    out.append((roots[moved], joined[moved], np.full(moved.sum(), np.nan)))
                inside = joined[:, None] == joined[None, :]
                n = min(best, len(ids) - 1)
                for side in (inside, ~inside):
                    near = np.where(side, close, -2)
                    others = np.argpartition(-near, n - 1, axis=1)[:, :n]
                    score = np.take_along_axis(near, others, 1).ravel()
                    real = score > -2
                    out.append((np.repeat(ids, n)[real], ids[others].ravel()[real], score[real]))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x), from_pandas=True) for x in zip(*out)],
                    ["vec_id", "other", "score"])

    return (groups.where(F.size("members") > 1).select("members")
            .mapInArrow(meet, "vec_id long, other long, score double"))


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``root``, the component of ``vec_id``; a vector without links is its own."""
    return (rows.join(as_small_side(roots.withColumnRenamed("node", "vec_id")), "vec_id", "left")
            .withColumn("root", F.coalesce("root", "vec_id")))


def _lists(found: DataFrame, roots: DataFrame) -> DataFrame:
    """The ``LIST`` nearest others of each vector in its component, and as many outside it."""
    others = roots.select(F.col("node").alias("other"), F.col("root").alias("other_root"))
    order = Window.partitionBy("vec_id", "inside").orderBy(F.desc("score"), "other")
    return saved(_with_roots(found.groupBy("vec_id", "other").agg(F.max("score").alias("score")),
                             roots)
                 .join(as_small_side(others), "other", "left")
                 .withColumn("inside", F.col("root") == F.coalesce("other_root", "other"))
                 .withColumn("n", F.row_number().over(order)).where(F.col("n") <= LIST)
                 .select("vec_id", "other", "score"), "graph")


def _united(roots: DataFrame, found: DataFrame) -> DataFrame:
    """``roots`` after the links that were found."""
    return components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(
        found.where("score is null").select(F.col("vec_id").alias("a"), F.col("other").alias("b"))))


def _dealt(vectors: DataFrame, roots: DataFrame, planes: int, partitions: int,
           seed: int) -> tuple[DataFrame, float]:
    """Groups of vectors that lie on the same sides of ``planes`` random planes.

    Sides of many vectors are cut into parts; also returns the share of a
    side's pairs that still meet, averaged over the vectors.
    """

    @F.pandas_udf("array<long>")
    def sides(vector):
        import pandas as pd

        rows = np.stack(vector).astype(np.float64)
        normals = np.random.default_rng(seed).standard_normal((partitions, rows.shape[1], planes))
        above = np.einsum("nd,pdb->npb", rows, normals, optimize=True) > 0
        return pd.Series(list((above << np.arange(planes)).sum(2)))

    dealt = saved(_with_roots(vectors, roots).select(
        "vec_id", "root", "embedding", F.posexplode(sides("embedding")).alias("partition", "side")),
        "sides")
    parts = saved(dealt.groupBy("partition", "side").agg(F.count("*").alias("n"))
                  .withColumn("parts", F.ceil(F.col("n") / F.lit(2 * PART))), "parts")
    share = parts.agg(F.sum(F.col("n") / F.col("parts")) / F.sum("n")).first()[0]
    groups = (dealt.join(parts, ["partition", "side"])
              .groupBy("partition", "side", F.pmod(F.xxhash64("vec_id", "partition", F.lit(seed)),
                                                   "parts"))
              .agg(F.collect_list(F.struct("vec_id", "root", "embedding")).alias("members")))
    return groups, 1.0 if share is None else share


def _around(graph: DataFrame, vectors: DataFrame, roots: DataFrame, turn: int) -> DataFrame:
    """Groups of the neighbours of each vector, in both directions."""
    around = (graph.select(F.col("vec_id").alias("centre"), F.col("other").alias("vec_id"))
              .unionByName(graph.select(F.col("other").alias("centre"), "vec_id")).distinct())
    crowds = around.groupBy("centre").agg(F.ceil(F.count("*") / F.lit(MEETING)).alias("parts"))
    return (_with_roots(around.join(crowds, "centre"), roots).join(vectors, "vec_id")
            .groupBy("centre", F.pmod(F.xxhash64("vec_id", F.lit(turn)), "parts"))
            .agg(F.collect_list(F.struct("vec_id", "root", "embedding")).alias("members")))


def _tally(roots: DataFrame) -> tuple[int, int]:
    """How many components there are, and how many unions of vectors made them."""
    row = roots.agg(F.count_if(F.col("node") == F.col("root")),
                    F.count_if(F.col("node") != F.col("root"))).first()
    return row[0], row[1]


def _component_links(vectors: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """(vec_id, n_links): every link inside a component, counted block by block."""
    joined = roots.select(F.col("node").alias("vec_id"), F.col("root").alias("bucket"))
    sizes = joined.groupBy("bucket").agg(F.ceil(F.count("*") / F.lit(CHUNK)).cast("int")
                                         .alias("chunks"))
    placed = (joined.join(sizes, "bucket").join(vectors, "vec_id")
              .withColumn("chunk", F.pmod(F.xxhash64("vec_id"), "chunks").cast("int")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, members in zip(batch["low"], batch["high"], batch["members"]):
                low, high, members = low.as_py(), high.as_py(), members.values
                ids, chunk = members.field("vec_id").to_numpy(), members.field("chunk").to_numpy()
                rows = unit(matrix(members.field("embedding")))
                close = rows @ rows.T >= threshold
                close &= ids[:, None] != ids[None, :]
                if low != high:
                    close &= chunk[:, None] != chunk[None, :]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(close.sum(1))],
                                                 ["vec_id", "n_links"])

    return (chunk_pairs(placed, ["vec_id", "embedding"])
            .mapInArrow(count, "vec_id long, n_links long")
            .groupBy("vec_id").agg(F.sum("n_links").alias("n_links")))


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = THRESHOLD,
                           seed: int = 7) -> DataFrame:
    """Links of cosine ``threshold`` or more between vectors, one row per vector.

    ``embeddings`` has ``vec_id`` (unique) and ``embedding``; other columns are
    ignored. Returns ``vec_id``, ``n_links`` (other vectors it is linked to),
    ``component_id`` (least id it reaches over links, its own included) and
    ``kept`` (whether that is its own). Vectors without a direction link with
    nothing.

    Each vector has short lists of neighbours, at first from random partitions:
    one of vectors in its own component and one of others, so that a group of
    copies doesn't hide what lies near it. Then neighbours of a common vector
    meet and improve each other's lists, and new partitions are dealt. All links
    between vectors that meet join components, whether a list has room for them
    or not.

    This ends when two things hold. The partitions alone were enough for a pair
    right at the threshold to meet with odds ``RECALL``; that takes more of them
    the more vectors there are. And the last turn, whose new partitions look at
    the whole table afresh, united hardly anything, measured against the number
    of components, so that a huge one doesn't outweigh many small ones. In the
    end each component's vectors are compared with each other, in blocks, to
    count all their links.
    """
    vectors = saved(usable_vectors(embeddings), "vectors")
    none = embeddings.sparkSession.createDataFrame([], "vec_id long, root long, n_links long")
    linked = reduce(DataFrame.unionByName, [_linked(space, threshold, seed)
                                            for space in spaces(vectors)] or [none])
    return (embeddings.select(F.col("vec_id").cast("long")).join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("root", "vec_id").alias("component_id"),
                    (F.coalesce("root", "vec_id") == F.col("vec_id")).alias("kept")))


def _linked(vectors: DataFrame, threshold: float, seed: int) -> DataFrame:
    """(vec_id, root, n_links) for the vectors of one length that have links."""
    count = vectors.count()
    planes = max(0, math.ceil(math.log2(max(count, 1) / PART)))
    odds = (1 - math.acos(threshold) / math.pi) ** planes
    partitions = max(AGAIN, math.ceil(math.log(1 - RECALL) / math.log1p(-odds)) if odds < 1 else 1)
    roots = vectors.select(F.col("vec_id").alias("node"), F.col("vec_id").alias("root")).limit(0)
    graph, unions, missed = None, 0, 1.0
    for turn in itertools.count():
        groups, share = _dealt(vectors, roots, planes, partitions, seed + turn)
        missed *= (1 - odds * share) ** partitions
        found = _meetings(groups, LIST, threshold)
        if graph is not None:
            found = found.unionByName(_meetings(_around(graph, vectors, roots, turn), LIST // 2,
                                                threshold))
        found = saved(found, "found")
        roots = _united(roots, found)
        before, (several, unions) = unions, _tally(roots)
        if turn and missed <= 1 - RECALL and unions - before <= (1 - RECALL) * several:
            break
        lists = found.where("score is not null")
        graph = _lists(lists if graph is None else graph.unionByName(lists), roots)
        partitions = AGAIN
    links = _component_links(vectors, roots, threshold)
    return roots.withColumnRenamed("node", "vec_id").join(links, "vec_id", "left").select(
        "vec_id", "root", "n_links")
