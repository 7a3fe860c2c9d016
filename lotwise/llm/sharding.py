"""Placing documents on the shards of a tree of regions and racks by weighted hash draws."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.ordering import with_total_before

SHARDS = 16
SHARDS_OF_RACK = 4
RACKS_OF_REGION = 2

# Region to rack to shard to weight.
Tree = dict[int, dict[int, dict[int, float]]]


def shard_tree(shards: int, founding: int = SHARDS) -> Tree:
    """Shards 0 up to ``shards``, all of weight 1.

    The first ``founding`` ones stand in racks of 4 and regions of 2 racks. Each
    later one is a region of its own, so it took documents only into itself.
    """
    tree: Tree = {}
    for shard in range(min(shards, founding)):
        rack = shard // SHARDS_OF_RACK
        tree.setdefault(rack // RACKS_OF_REGION, {}).setdefault(rack, {})[shard] = 1.0
    for shard in range(founding, shards):
        tree[len(tree)] = {shard: {shard: 1.0}}
    return tree


def _draw(key: Column, level: str, weights: dict[int, float]) -> Column:
    """The child that a key draws, each with odds in proportion to its weight.

    Every child gets an exponential draw from a hash of the key and its own
    number, divided by its weight; the least wins. A child's draw doesn't
    depend on the others, so a changed weight moves keys only to or from it.
    """
    draws = []
    for child, weight in weights.items():
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(child)), 11)
        uniform = (bits + F.lit(1)) / F.lit(float((1 << 53) + 1))
        draws.append(F.struct((-F.log(uniform) / F.lit(weight)).alias("draw"),
                              F.lit(child).alias("child")))
    return F.least(*draws)["child"] if len(draws) > 1 else F.lit(next(iter(weights)))


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of each key: a draw among the regions, then the racks, then the shards.

    A subtree weighs as much as its shards. A changed weight moves keys only
    between the subtrees that hold it and the rest; inside every other subtree
    all keys stay. A new region takes keys only into itself.
    """

    def among(level: str, children: dict, place) -> Column:
        if len(children) == 1:
            return place(next(iter(children.values())))
        drawn = _draw(key, level, {c: _weight(below) for c, below in children.items()})
        chosen = None
        for child, below in children.items():
            case = drawn == child
            chosen = F.when(case, place(below)) if chosen is None else chosen.when(
                case, place(below))
        return chosen

    def _weight(below) -> float:
        return below if isinstance(below, float) else sum(map(_weight, below.values()))

    return among("region", tree, lambda racks: among(
        "rack", racks, lambda shards: _draw(key, "shard", shards)))


def place_documents(docs: DataFrame, shards: int = SHARDS,
                    founding: int | None = None) -> DataFrame:
    """Shard and slot of each document.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Only the id and the tree decide the shard. Returns ``doc_id``, ``size``
    (bytes of the text in UTF-8 and 1 for its end), ``text_crc32`` (null texts:
    0), ``shard``, ``slot`` (0, 1, 2, ... in each shard, in the order of a hash)
    and ``grown_shard``: its place if one more shard joins as a region of its own.
    ``founding`` is the number of shards that the layout began with (by default
    ``SHARDS``, or all if there are fewer); keep it when shards are added.
    """
    founding = min(shards, SHARDS) if founding is None else founding
    tree, grown = (shard_tree(n, founding) for n in (shards, shards + 1))
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).cast("int").alias("shard"),
        shard_of(F.col("doc_id"), grown).cast("int").alias("grown_shard"),
        F.lit(1).alias("one"))
    order = [F.xxhash64("doc_id", F.lit("slot")), F.col("doc_id")]
    return (with_total_before(placed, ["shard"], order, "one", "slot")
            .withColumn("slot", F.col("slot").cast("long")).drop("one"))
