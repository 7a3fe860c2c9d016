"""Connected components by distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.common import saved


def _flattened(parents: DataFrame) -> DataFrame:
    """Point every node of a forest at its tree's root by pointer doubling."""
    while True:
        upper = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        stepped = saved(parents.join(upper, "parent", "left")
                        .select("node", F.coalesce("above", "parent").alias("parent"),
                                F.col("above").isNotNull().alias("moved")), "forest")
        parents = stepped.select("node", "parent")
        if stepped.where("moved").isEmpty():
            return parents


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b longs); root is its component's least node.

    Each pass unites every root with its least neighbouring root, flattens the
    trees, and keeps only the edges between different roots, so the edges left
    shrink geometrically and a hub's edges collapse in the first passes.
    Passes are written to the shared folder. Null ends and loops are ignored.
    """
    left = saved(edges.where("a != b").select(F.greatest("a", "b").alias("high"),
                                              F.least("a", "b").alias("low")).distinct(), "edges")
    roots = None
    while not left.isEmpty():
        parents = _flattened(left.groupBy("high").agg(F.min("low").alias("parent"))
                             .withColumnRenamed("high", "node"))
        if roots is None:
            nodes = left.select(F.explode(F.array("high", "low")).alias("node")).distinct()
            roots = nodes.withColumn("root", F.col("node"))
        roots = saved(roots.join(parents.withColumnRenamed("node", "root"), "root", "left")
                      .select("node", F.coalesce("parent", "root").alias("root")), "roots")
        for end in ("high", "low"):
            step = parents.select(F.col("node").alias(end), "parent")
            left = (left.join(step, end, "left")
                    .withColumn(end, F.coalesce("parent", end)).drop("parent"))
        left = saved(left.where("high != low")
                     .select(F.greatest("high", "low").alias("high"),
                             F.least("high", "low").alias("low")).distinct(), "edges")
    if roots is None:
        return left.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots
