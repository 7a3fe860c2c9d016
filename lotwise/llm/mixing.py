"""Mixing sources to target shares by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.common import as_small_side, saved
from lotwise.llm.ordering import with_total_before

# Times that a document may be repeated to fill its source's share.
REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """Words that the mix should take from each source, from (source_key, source_size).

    Sources, in the order of their keys, weigh 1, 2, 3, 1, 2, 3 and so on and
    share the sum of all sizes by weight. No target exceeds ``repeats`` times
    its source's size; what is above goes to the others by weight. With sources
    in the order in which they fill up, the first one that doesn't gives the
    words for each unit of weight.
    """
    everything = Window.partitionBy()
    weighed = sizes.withColumn("weight", ((F.row_number().over(Window.orderBy("source_key")) - 1)
                                          % 3 + 1).cast("double"))
    filling = Window.orderBy("full_at", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    spent, gone = (F.coalesce(F.sum(c).over(filling), F.lit(0.0)) for c in ("most", "weight"))
    level = F.try_divide(F.sum("source_size").over(everything) - spent,
                         F.sum("weight").over(everything) - gone)
    levels = (weighed.withColumn("most", F.col("source_size") * F.lit(float(repeats)))
              .withColumn("full_at", F.col("most") / F.col("weight"))
              .withColumn("level", level))
    unit = F.min(F.when(F.col("level") <= F.col("full_at"),
                        F.struct("full_at", "source_key", "level"))).over(everything)["level"]
    return levels.select("source_key", "source_size",
                         F.least(F.col("most"), F.coalesce(unit, F.lit(0.0)) * F.col("weight"))
                         .alias("target"))


def mix_sources(docs: DataFrame, repeats: int = REPEATS, seed: int = 11) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id`` (unique), ``text`` and ``source``; other columns are
    ignored; null is a source of its own, the last. Returns ``doc_id``, ``size``
    (words), ``source_size``, ``target`` (words its source should give) and
    ``copies`` (0 to ``repeats``).

    The documents of a source stand in a line, shuffled by a hash of their ids,
    as many times over as its target asks for. Each has a virtual finish time:
    the words up to its end in the line, divided by the target. Over all
    sources, documents are taken by finish time until the mix holds as many
    words as the input, so every source ends near its target. Documents without
    a word are never taken.
    """
    key = F.struct(F.col("source").isNull().alias("last"),
                   F.coalesce("source", F.lit("")).alias("name"))
    sized = saved(docs.select(
        "doc_id", key.alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("shuffled")), "sizes")
    targets = saved(source_targets(
        sized.groupBy("source_key").agg(F.sum("size").alias("source_size")), repeats), "targets")
    lined = with_total_before(sized.where("size > 0"), ["source_key"],
                              [F.col("shuffled"), F.col("doc_id")], "size", "before")
    rounds = F.sequence(F.lit(0), F.least(F.lit(repeats), F.ceil(
        F.col("target") / F.col("source_size"))).cast("int") - 1)
    copies = (lined.join(as_small_side(targets), "source_key")
              .select("doc_id", "size", "shuffled", "before", "source_size", "target",
                      F.explode(rounds).alias("round"))
              .select("doc_id", "size", "shuffled", "round",
                      ((F.col("round") * F.col("source_size") + F.col("before") + F.col("size"))
                       / F.col("target")).alias("finish")))
    order = [F.col("finish"), F.col("shuffled"), F.col("doc_id"), F.col("round")]
    queued = with_total_before(copies, [], order, "size", "total")
    budget = targets.agg(F.sum("source_size").alias("budget"))
    taken = (queued.crossJoin(F.broadcast(budget))
             .where(F.col("total") + F.col("size") <= F.col("budget"))
             .groupBy("doc_id").agg(F.count("*").cast("int").alias("copies")))
    return (sized.join(as_small_side(targets), "source_key").join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("copies", F.lit(0)).alias("copies")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, repeated as often as it takes them, all columns kept."""
    taken = saved(mix_sources(docs).where("copies > 0").select(
        "doc_id", F.explode(F.expr("array_repeat(0, copies)")).alias("_")).drop("_"), "mix")
    return docs.join(as_small_side(taken), "doc_id").select(docs.columns)
